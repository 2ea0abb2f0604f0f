"""Exact co-occurrence statistics over the users that two movies have in common.

These are the entries of A^T A for the user-by-movie matrix A. A self-join on the user would shuffle one row per movie
pair per user, and send all pairs of the most active user to a single task. Instead, the product is computed in tiles.
Movies are assigned to blocks by audience size, so a user's movies span few blocks and are replicated to few tiles,
regardless of the number of rare titles. Each tile's users are hash-sharded according to its load; a task multiplies
two blocks for one shard and emits one partial sum per movie pair. Task input, memory and output stay bounded under
user or movie skew, and no users are dropped. The input is read twice, so it should be a stored or staged table.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinreel.operators.lookup import lookup_join
from twinreel.operators.ordered import assign_sequence_numbers
from twinreel.operators.tile_product import multiply_tile
from twinreel.session import estimate_partition_count
from twinreel.storage.workspace import staged

PAIR_COLUMNS = ("movie_id", "other_movie_id")
MIN_SHARED_VIEWERS = 3
# The sums needed for a correlation, each mapped to the rating factors multiplied in its terms.
_MOMENTS = {f"sum_{term}": term for term in ("x", "y", "xx", "yy", "xy")}
# A variance this small, relative to the sum of squares, is floating-point error on constant ratings.
_VARIANCE_EPSILON = 1e-12
# Approximate size of one entry collected into a list, measured in narrow rows.
_SIZE_FACTOR_PER_ENTRY = 5


@dataclass(frozen=True)
class Tiling:
    """Task sizing: about ``movies_per_block`` squared sums, computed from ``entries_per_task`` input rows."""

    movies_per_block: int = 1024
    entries_per_task: int = 4_000_000


def count_shared_viewers(
    viewers: DataFrame, min_common: int = MIN_SHARED_VIEWERS, tiling: Tiling = Tiling()
) -> DataFrame:
    """Return every movie pair with at least ``min_common`` shared viewers, in both directions.

    ``viewers`` must be unique on ``user_id`` and ``movie_id``. The result has ``n_common`` and each movie's audience
    size, ``n_viewers`` and ``other_n_viewers``.
    """
    viewers = viewers.select("user_id", "movie_id")
    user_counts = _count_users_per_movie(viewers, min_common)
    pairs = symmetrize_pairs(
        _compute_pair_moments(viewers, user_counts, {}, min_common, tiling)
    )
    pairs = lookup_join(
        pairs, user_counts.toDF("other_movie_id", "other_n_viewers"), ["other_movie_id"]
    )
    return lookup_join(pairs, user_counts.toDF("movie_id", "n_viewers"), ["movie_id"])


def viewer_union_size() -> Column:
    """Return the number of users who watched either movie, for a row of :func:`count_shared_viewers`."""
    return F.col("n_viewers") + F.col("other_n_viewers") - F.col("n_common")


def jaccard() -> Column:
    """Return the Jaccard similarity of the two audiences, for a row of :func:`count_shared_viewers`."""
    return F.col("n_common") / viewer_union_size()


def cosine() -> Column:
    """Return the cosine similarity of the two audiences, for a row of :func:`count_shared_viewers`."""
    return F.col("n_common") / F.sqrt(
        F.col("n_viewers").cast("double") * F.col("other_n_viewers")
    )


def rating_correlations(
    ratings: DataFrame, min_common: int, tiling: Tiling = Tiling()
) -> DataFrame:
    """Compute ``n_common`` and the Pearson ``correlation`` over shared raters for each pair, in both directions.

    ``ratings`` must have one ``rating`` per ``user_id`` and ``movie_id``. Pairs with fewer than ``min_common`` shared
    raters, or with zero variance on either side, are excluded.
    """
    ratings = ratings.select("user_id", "movie_id", "rating")
    sums = _compute_pair_moments(
        ratings,
        _count_users_per_movie(ratings, min_common),
        _MOMENTS,
        min_common,
        tiling,
    )

    def scaled_cov(a: str, b: str) -> Column:
        return F.col("n_common") * F.col(f"sum_{a}{b}") - F.col(f"sum_{a}") * F.col(
            f"sum_{b}"
        )

    def has_variance(a: str) -> Column:
        return scaled_cov(a, a) > _VARIANCE_EPSILON * F.col("n_common") * F.col(
            f"sum_{a}{a}"
        )

    correlation = F.try_divide(
        scaled_cov("x", "y"), F.sqrt(scaled_cov("x", "x") * scaled_cov("y", "y"))
    )
    valid_pairs = sums.filter(has_variance("x") & has_variance("y"))
    return symmetrize_pairs(
        valid_pairs.select(*PAIR_COLUMNS, "n_common", correlation.alias("correlation"))
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each movie pair in both directions."""
    swapped = F.struct(
        F.col(PAIR_COLUMNS[1]).alias(PAIR_COLUMNS[0]),
        F.col(PAIR_COLUMNS[0]).alias(PAIR_COLUMNS[1]),
    )
    other_cols = [name for name in pairs.columns if name not in PAIR_COLUMNS]
    return pairs.select(
        F.inline(F.array(F.struct(*PAIR_COLUMNS), swapped)), *other_cols
    )


def _count_users_per_movie(entries: DataFrame, min_common: int) -> DataFrame:
    """Count ``n_users`` per movie, dropping movies with too few users to appear in any pair."""
    user_counts = entries.groupBy("movie_id").agg(F.count("*").alias("n_users"))
    return staged(user_counts.filter(F.col("n_users") >= min_common), "audiences")


def _compute_pair_moments(
    entries: DataFrame,
    user_counts: DataFrame,
    moments: Mapping[str, str],
    min_common: int,
    tiling: Tiling,
) -> DataFrame:
    """Compute ``n_common`` and ``moments`` for pairs with at least ``min_common`` shared users, in one direction."""
    spark = entries.sparkSession
    n_movies, n_entries = (
        size or 1 for size in user_counts.agg(F.count("*"), F.sum("n_users")).first()
    )
    block_entries = lookup_join(
        entries,
        _assign_blocks(user_counts, n_movies, tiling.movies_per_block),
        ["movie_id"],
    )
    user_partitioning = [
        estimate_partition_count(spark, _SIZE_FACTOR_PER_ENTRY * n_entries),
        "user_id",
    ]
    user_blocks = block_entries.repartition(*user_partitioning).groupBy(
        "user_id", "block"
    )
    fields = entries.drop("user_id").columns
    user_blocks = user_blocks.agg(F.collect_list(F.struct(*fields)).alias("entries"))
    # A struct of arrays is much smaller to shuffle than an array of structs.
    arrays = F.struct(*[F.col("entries")[name].alias(name) for name in fields])
    user_blocks = user_blocks.select(
        "user_id", "block", arrays.alias("arrays"), F.size("entries").alias("size")
    )
    user_blocks = staged(user_blocks, "lists").repartition(*user_partitioning)
    left, right = (
        user_blocks.toDF("user_id", f"{side}_block", side, f"{side}_size")
        for side in ("left", "right")
    )
    block_pairs = left.join(right.hint("merge"), "user_id").filter(
        F.col("left_block") <= F.col("right_block")
    )
    tile_id = F.shiftright(
        F.col("right_block") * (F.col("right_block") + 1), 1
    ) + F.col("left_block")
    block_pairs = block_pairs.withColumn("tile", tile_id)

    n_tasks, n_shards, first_task = _shares(block_pairs, tiling.entries_per_task)
    sharded = (
        block_pairs.withColumns(
            {
                "shard": F.pmod(F.xxhash64("user_id"), n_shards),
                "is_whole": n_shards == 1,
            }
        )
        .withColumn("task", ((first_task + F.col("shard")) % n_tasks).cast("int"))
        .withColumn(
            "right", F.when(F.col("left_block") != F.col("right_block"), F.col("right"))
        )
        .select(
            "task", "left_block", "right_block", "shard", "is_whole", "left", "right"
        )
        .repartitionById(n_tasks, "task")
    )

    schema = ", ".join(
        [f"{name} bigint" for name in (*PAIR_COLUMNS, "n_common")]
        + [f"{name} double" for name in moments]
    )
    # A task can apply the threshold locally only if it sees all users of its tile.
    partial_sums = sharded.groupBy(
        "task", "left_block", "right_block", "shard"
    ).applyInArrow(
        lambda tile: multiply_tile(
            tile, moments, min_common if tile["is_whole"][0].as_py() else 1
        ),
        schema,
    )
    totals = partial_sums.repartition(n_tasks, *PAIR_COLUMNS).groupBy(*PAIR_COLUMNS)
    totals = totals.agg(*[F.sum(name).alias(name) for name in ("n_common", *moments)])
    return totals.filter(F.col("n_common") >= min_common)


def _assign_blocks(
    user_counts: DataFrame, n_movies: int, movies_per_block: int
) -> DataFrame:
    """Assign each movie to a ``block``, in descending order of user count."""
    if n_movies <= movies_per_block:
        return user_counts.select("movie_id", F.lit(0).alias("block"))
    ranked, window = assign_sequence_numbers(
        user_counts.withColumn("rarity", -F.col("n_users")), ["rarity", "movie_id"]
    )
    block = F.floor((F.col("rank") - 1) / movies_per_block).alias("block")
    return staged(
        window.with_row_number(ranked, "rank").select("movie_id", block), "blocks"
    )


def _shares(sides: DataFrame, entries_per_task: int) -> tuple[int, Column, Column]:
    """Return the task count and, as expressions over ``tile``, each tile's shard count and first task index.

    Only tiles that exceed one task's share of the load are collected to the driver; there are fewer of them than tasks.
    """
    loads = staged(
        sides.groupBy("tile").agg(
            F.sum(F.col("left_size") + F.col("right_size")).alias("load")
        ),
        "loads",
    )
    total_load = loads.agg(F.sum("load")).first()[0] or 1
    n_tasks = max(
        estimate_partition_count(sides.sparkSession, total_load),
        math.ceil(total_load / entries_per_task),
    )
    shard_counts = loads.select(
        "tile", F.ceil(F.col("load") / total_load * n_tasks).alias("shards")
    )
    shards_by_tile = dict(sorted(shard_counts.filter(F.col("shards") > 1).collect()))
    if not shards_by_tile:
        return n_tasks, F.lit(1), F.col("tile")

    def lookup_by_tile(values: Iterable[int]) -> Column:
        return F.create_map(
            *map(F.lit, itertools.chain(*zip(shards_by_tile, values)))
        ).cast("map<bigint, int>")[F.col("tile")]

    # Assign shards round-robin; hashing so few of them would give some tasks twice the average load.
    first_task = lookup_by_tile(
        itertools.accumulate(shards_by_tile.values(), initial=0)
    )
    return (
        n_tasks,
        F.coalesce(lookup_by_tile(shards_by_tile.values()), F.lit(1)),
        F.coalesce(first_task, "tile"),
    )
