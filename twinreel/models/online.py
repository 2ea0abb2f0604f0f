"""Streaming recommendation updates between batch training runs."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from twinreel.config import StreamOptions
from twinreel.functions.clock import DAY
from twinreel.models.recommender import NeighbourModel
from twinreel.operators.lookup import filter_in_catalog
from twinreel.operators.viewing import USER_MOVIE_KEY, filter_watches
from twinreel.session import run_concurrently
from twinreel.storage.tables import (
    COMPACT_AT_VERSIONS,
    AppendTable,
    KeyedTable,
    SnapshotTable,
)
from twinreel.storage.workspace import cached, staged_briefly
from twinreel.streaming.runner import for_each_batch

_SEEN_SCHEMA = "user_id bigint, movie_id bigint, bucket int"
_RECOMMENDATIONS_SCHEMA = "user_id bigint, n_seen bigint, model_no int, movies array<struct<place: int, movie_id: bigint, score: double>>"


class OnlineRecommender:
    """Maintains per-user recommendations through batch training and streaming updates.

    Watch history, the model and the recommendations are stored under ``path``. ``lists_path`` optionally overrides
    the location of the streaming recommendations.

    A training run writes recommendations for all users, and a micro-batch for the users with watches in it, using the
    latest model. They write to separate recommendation tables, so they can run concurrently. Reads return the list
    based on the most watched movies, breaking ties by the newer model version.

    Watch history is hash-bucketed by user, so a micro-batch reads only its own users' buckets. The bucket count is
    pinned to the number of shuffle partitions on first initialisation.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        movies: DataFrame,
        lists_path: str | None = None,
    ):
        self.spark = spark
        self.movies = movies
        # Use a grace period because a training run may still be reading files that the stream has compacted.
        self.seen = AppendTable(
            spark, f"{path}/seen", _SEEN_SCHEMA, ["bucket"], grace_seconds=DAY
        )
        self.model = NeighbourModel(spark, f"{path}/model")
        self.trained_lists = SnapshotTable(
            spark, f"{path}/trained_lists", _RECOMMENDATIONS_SCHEMA
        )
        self.streamed_lists = KeyedTable(
            spark,
            lists_path or f"{path}/streamed_lists",
            _RECOMMENDATIONS_SCHEMA,
            ["user_id"],
        )
        n_buckets = self.seen.folder.pinned(
            "_buckets", int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self._bucket = (
            F.pmod(F.xxhash64("user_id"), F.lit(n_buckets)).cast("int").alias("bucket")
        )

    def train(self, history: DataFrame | None = None) -> None:
        """Append new watches from ``history``, retrain on all stored pairs and refresh every user's recommendations."""
        if history is not None:
            pairs = self._merged(self.seen.read(), self._watched(history))
            self.seen.append(pairs.filter("is_new"), write_id=uuid.uuid4().hex)
        # Deduplicate because a training run and a micro-batch may append the same pair concurrently.
        with staged_briefly(
            self.seen.read().select(*USER_MOVIE_KEY).distinct(), "seen"
        ) as seen:
            self.model.train(seen)
            self.trained_lists.replace(self._lists(seen))

    def start(self, events: DataFrame, options: StreamOptions) -> StreamingQuery:
        """Start a streaming query that updates recommendations from ``events``."""
        return for_each_batch(
            self._watched(events), self._update, "online_recommendations", options
        )

    def read(self) -> DataFrame:
        """Return the current recommendations for users who have watched some, but not all, movies."""
        combined = self.trained_lists.read().unionByName(self.streamed_lists.read())
        latest = combined.groupBy("user_id").agg(
            F.max(F.struct("n_seen", "model_no", "movies")).alias("list")
        )
        return latest.select("user_id", F.inline("list.movies"), "list.model_no")

    def recommend_to_all(self) -> DataFrame:
        """Compute recommendations with the latest model for every user with watch history."""
        return self.model.recommend(self.seen.read().select(*USER_MOVIE_KEY).distinct())

    def _watched(self, events: DataFrame) -> DataFrame:
        return filter_in_catalog(
            filter_watches(events).select(*USER_MOVIE_KEY), self.movies
        )

    def _merged(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        """Union and deduplicate the user-movie pairs, adding ``bucket`` and an ``is_new`` flag."""
        grouped = existing.unionByName(incoming, allowMissingColumns=True).groupBy(
            *USER_MOVIE_KEY
        )
        return grouped.agg(F.max("bucket").isNull().alias("is_new")).select(
            "*", self._bucket
        )

    def _lists(self, seen: DataFrame) -> DataFrame:
        """Build one row per user. Users with no unseen movies get null ``movies``, superseding any earlier list."""
        version = self.model.table.version()
        ranked = self.model.recommend(seen, version=version).groupBy("user_id")
        recommendations = ranked.agg(
            F.sort_array(F.collect_list(F.struct("place", "movie_id", "score"))).alias(
                "movies"
            )
        )
        users = seen.groupBy("user_id").agg(
            F.count("*").alias("n_seen"), F.lit(version).alias("model_no")
        )
        return users.join(recommendations, "user_id", "left")

    def _update(self, batch: DataFrame, write_id: str) -> None:
        with cached(batch):
            if not (
                buckets := [
                    bucket
                    for (bucket,) in batch.select(self._bucket).distinct().collect()
                ]
            ):
                return
            bucket_pairs = self.seen.read().filter(F.col("bucket").isin(buckets))
            existing = bucket_pairs.join(
                batch.select("user_id").distinct(), "user_id", "left_semi"
            )
            with staged_briefly(self._merged(existing, batch), "watched") as pairs:
                recommendations = self._lists(pairs.select(*USER_MOVIE_KEY))
                writes = [
                    (self.seen.append, pairs.filter("is_new")),
                    (self.streamed_lists.upsert, recommendations),
                ]
                run_concurrently(
                    self.spark, [partial(write, df, write_id) for write, df in writes]
                )
        self.streamed_lists.compact(COMPACT_AT_VERSIONS)
