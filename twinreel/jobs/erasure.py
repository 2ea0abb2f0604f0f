"""Forgetting users: a stored history from which their events can be removed, and means that follow it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinreel.operators.cleaning import type_means
from twinreel.operators.lookup import filter_in_catalog, large_lookup_join
from twinreel.operators.means import compute_filled_means
from twinreel.schemas import EVENT_SCHEMA
from twinreel.storage.tables import PartitionedTable, SnapshotTable, conform_to_schema
from twinreel.storage.workspace import staged_briefly

_MEANS_SCHEMA = "grain string, id_value bigint, event_type string, n_events bigint, avg_payload double"


class ErasableHistory:
    """All events at ``history_path``, and their means per type, user and catalog movie at ``means_path``.

    Events lie in buckets by user, so a request rewrites one bucket and not the whole history. The means note which
    version of the history they describe. A job that stopped between the two therefore catches up when it runs again.
    """

    def __init__(self, spark: SparkSession, history_path: str, means_path: str):
        self.events = PartitionedTable(
            spark, history_path, f"{EVENT_SCHEMA}, bucket int", "bucket"
        )
        self.means = SnapshotTable(spark, means_path, _MEANS_SCHEMA)

    def start_from(self, events: DataFrame, movies: DataFrame) -> None:
        """Store the events, in a bucket per shuffle partition, and their means. A stored history is left as it is."""
        if self.events.version() == 0:
            n_buckets = int(
                events.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            self.events.replace_partitions(
                events.withColumn(
                    "bucket", F.pmod(F.xxhash64("user_id"), F.lit(n_buckets))
                )
            )
        self._restate(movies)

    def erase(self, requests: DataFrame, movies: DataFrame) -> list[str]:
        """Remove every event of each ``user_id`` in ``requests``, and restate the means. A repeat changes nothing.

        Replaced files are removed if this object wrote them. The folders that earlier runs wrote are no longer read,
        and are returned: the erasure is complete once their owner has removed them.
        """
        if self.events.version() == 0:
            raise FileNotFoundError(f"no history at {self.events.folder.path}")
        with staged_briefly(
            requests.select("user_id").dropna().distinct(), "erased-users"
        ) as users:
            affected = large_lookup_join(
                self.events.read().select("user_id", "bucket"),
                users,
                ["user_id"],
                "semi",
            )
            if buckets := [
                bucket for (bucket,) in affected.select("bucket").distinct().collect()
            ]:
                remaining = large_lookup_join(
                    self.events.read(only=buckets), users, ["user_id"], "anti"
                )
                self.events.replace_partitions(remaining, including=buckets)
        self._restate(movies)
        return self.events.prune() + self.means.prune()

    def _restate(self, movies: DataFrame) -> None:
        """A changed fill value moves the means of users and movies that lost no event, so all are computed anew."""
        label = f"history-{self.events.version()}"
        events = self.events.read()
        if self.means.label() == label:
            return
        with staged_briefly(type_means(events), "type-means") as types:
            fills = types.select("event_type", "fill_value")
            grains = {
                "type": types.withColumn("type_id", F.lit(None)),
                "user": compute_filled_means(events, "user_id", fills),
                "movie": filter_in_catalog(
                    compute_filled_means(events, "movie_id", fills), movies
                ),
            }
            parts = [
                conform_to_schema(
                    rows.withColumns(
                        {"grain": F.lit(grain), "id_value": F.col(f"{grain}_id")}
                    ),
                    _MEANS_SCHEMA,
                )
                for grain, rows in grains.items()
            ]
            self.means.replace(reduce(DataFrame.union, parts), label)
