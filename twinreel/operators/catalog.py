"""Transformations for the movie catalog and its change data capture (CDC) feed.

Each change contains the movie's full new state. Changes are ordered by ``changed_at`` and then ``change_id``, never
by arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinreel.functions.clock import DAY, time_bucket
from twinreel.functions.events import has_ids, has_timestamp
from twinreel.operators.fitting import misfit, split_by_reason
from twinreel.operators.lookup import lookup_join
from twinreel.operators.ordered import (
    OrderedWindow,
    SlicedWindow,
    as_of_join,
    apply_ordered_window,
)
from twinreel.operators.ranking import latest_per_group
from twinreel.schemas import (
    MOVIE_DETAIL_COLUMNS,
    MOVIE_VALUE_COLUMNS,
    MOVIES,
    TableSpec,
)


def validate_changes(
    feed: DataFrame, catalog_spec: TableSpec = MOVIES
) -> tuple[DataFrame, DataFrame]:
    """Split the feed into changes that are valid for the catalog table and rejected changes with a ``reason``."""
    reason = F.when(F.col("movie_id").isNull(), "missing_id").otherwise(
        misfit(catalog_spec)
    )
    return split_by_reason(feed.withColumn("reason", reason))


def catalog_to_changes(movies: DataFrame) -> DataFrame:
    """Convert catalog rows to change records with a null id and timestamp, which sort before all real changes."""
    return movies.withColumns(
        {
            "change_id": F.lit(None).cast("bigint"),
            "withdrawn": F.lit(False),
            "changed_at": F.lit(None).cast("timestamp_ntz"),
        }
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each movie, including withdrawals."""
    return latest_per_group(
        _drop_null_movie_ids(changes), ["movie_id"], ["changed_at", "change_id"]
    )


def changes_to_catalog(latest_changes: DataFrame) -> DataFrame:
    """Convert the latest changes to catalog rows, dropping withdrawn movies and keeping the source ``change_id``."""
    return latest_changes.filter(~_is_true("withdrawn")).select(
        "movie_id", *MOVIE_VALUE_COLUMNS, "change_id"
    )


def apply_change_feed(movies: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the catalog with all changes in the feed applied."""
    return changes_to_catalog(
        get_latest_changes(catalog_to_changes(movies).unionByName(feed))
    )


def build_version_history(movies: DataFrame, feed: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each movie, with version numbers and validity periods.

    No-op changes don't create a version. ``valid_from`` is null for the initial catalog row, and ``valid_to`` is null
    for the current version.
    """
    changes = catalog_to_changes(movies).unionByName(_drop_null_movie_ids(feed))
    state = F.struct(*MOVIE_VALUE_COLUMNS, _is_true("withdrawn").alias("withdrawn"))
    states = changes.select(
        "movie_id",
        F.col("changed_at").alias("valid_from"),
        "change_id",
        state.alias("state"),
    )

    def build_versions(df: DataFrame, order: OrderedWindow) -> DataFrame:
        deduplicated = latest_per_group(df, ["movie_id", "valid_from"], ["change_id"])
        with_previous_state = order.with_previous(
            deduplicated, F.col("state"), "state_before"
        )
        changed = with_previous_state.filter(
            ~F.col("state").eqNullSafe(F.col("state_before"))
        ).drop("state_before")
        return order.with_row_number(
            order.with_next(changed, F.col("valid_from"), "valid_to"), "version_no"
        )

    window = SlicedWindow(
        ["movie_id"], ["valid_from"], time_bucket(F.col("valid_from"), DAY)
    )
    versions = apply_ordered_window(states, window, build_versions)
    return versions.select(
        "movie_id", F.col("version_no").cast("int"), "state.*", "valid_from", "valid_to"
    )


def with_movie_as_of(
    events: DataFrame, movies: DataFrame, feed: DataFrame
) -> DataFrame:
    """Enrich events with the movie's name, year and score as of the event time.

    ``change_id`` identifies the change in effect, and is null when the initial catalog row applies. Events are dropped
    if they lack an id or timestamp, or if the movie was unknown or withdrawn at the time.
    """
    changes = _drop_null_movie_ids(feed).select(
        "movie_id", "changed_at", "change_id", "withdrawn", *MOVIE_DETAIL_COLUMNS
    )
    with_change = as_of_join(
        events.filter(has_ids() & has_timestamp()),
        changes,
        "movie_id",
        "event_time",
        "changed_at",
    )
    initial_state = F.struct(*with_change.schema["change"].dataType.names).alias(
        "first_state"
    )
    joined = lookup_join(
        with_change,
        catalog_to_changes(movies).select("movie_id", initial_state),
        ["movie_id"],
        "left",
    )
    with_state = joined.withColumn("state", F.coalesce("change", "first_state"))
    listed_events = with_state.filter(
        F.col("state").isNotNull() & ~_is_true("state.withdrawn")
    )
    return listed_events.select(
        *events.columns,
        *[f"state.{name}" for name in (*MOVIE_DETAIL_COLUMNS, "change_id")],
    )


def _drop_null_movie_ids(changes: DataFrame) -> DataFrame:
    return changes.filter(F.col("movie_id").isNotNull())


def _is_true(col_name: str) -> Column:
    return F.coalesce(col_name, F.lit(False))
