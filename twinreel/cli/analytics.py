"""Commands for streaming views, models and reports."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from twinreel.cli.command import (
    EVENTS_ARG,
    argument,
    command,
    read_event_table,
    required_argument,
)
from twinreel.config import JobConfig
from twinreel.jobs.services import (
    VIEW_NAMES,
    StreamingViewService,
    require_trained_models,
)
from twinreel.models.shelf import ModelStore
from twinreel.queries import all_queries
from twinreel.schemas import MOVIES
from twinreel.streaming.events import logging_drops
from twinreel.streaming.runner import await_queries

_MODELS_ARG = required_argument("--models", "folder of the models")


@command(
    argument("views", "the views to keep", nargs="+", choices=VIEW_NAMES),
    required_argument("--output", "folder of the views"),
    argument(
        "--models",
        "folder that 'train' writes to, for the views that learn from the history",
    ),
)
def follow(spark: SparkSession, config: JobConfig, args: Namespace) -> None:
    """Maintain streaming views of the topic, each in a subfolder named after the view. If one fails, all stop."""
    topic = config.topic.open(spark)
    store = config.store.open(spark)
    options = config.stream
    services = {
        view: StreamingViewService(
            topic, store, f"{args.output}/{view}", options, args.models
        )
        for view in args.views
    }
    with logging_drops(spark):
        await_queries(
            (getattr(service, view)() for view, service in services.items()), options
        )


@command(EVENTS_ARG, _MODELS_ARG)
def train(spark: SparkSession, config: JobConfig, args: Namespace) -> None:
    """Fit imputation values, rating baselines, the rating model and the recommender on stored events."""
    ModelStore(spark, args.models).train(
        read_event_table(spark, args.events), config.store.open(spark).read(MOVIES)
    )


@command(_MODELS_ARG, required_argument("--output", "new Parquet folder for the lists"))
def recommend(spark: SparkSession, config: JobConfig, args: Namespace) -> None:
    """Write the top ten unseen movies for each user in the recommender model."""
    recommender = require_trained_models(spark, args.models).recommender(
        config.store.open(spark).read(MOVIES)
    )
    recommender.recommend_to_all().write.parquet(args.output)


@command(
    argument("name", "see the list command", choices=all_queries(), metavar="name"),
    required_argument("--data", "folder of the data set"),
    argument(
        "--output",
        "new Parquet folder for the result; without it, the first rows are shown",
    ),
)
def query(spark: SparkSession, config: JobConfig, args: Namespace) -> None:
    """Run a named query on a stored dataset."""
    result_df = all_queries()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


COMMANDS = (follow, train, recommend, query)
