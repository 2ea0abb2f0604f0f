"""Exact set-similarity join that uses prefix filtering to find users with nearly identical movie sets.

Two similar sets share several of their rarest movies (Chaudhuri, Ganti and Kaushik, 2006). With many users, even a
rare movie produces too many candidates, so the join key is a pair of movies: if movies are hashed into ``k`` buckets
("colours"), two of any ``k + 1`` shared movies fall in the same bucket (Wang, Xiao, Qin et al., 2016). A set has a few
such pairs per movie. A bitmap filter prunes most candidates inside the join, so they are never shuffled. Identical
sets are deduplicated before the search and expanded back to their users afterwards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinreel.operators.lookup import lookup_join
from twinreel.session import estimate_partition_count
from twinreel.storage.workspace import staged

ROWS_PER_TILE = 1_000

# A bitmap has one 64-bit word per eight movies, clamped to these bounds. Both are powers of two.
_FEWEST_WORDS, _MOST_WORDS = 2, 16
_MOVIES_PER_WORD = 8
# Approximate size of the join rows for one movie of a set, measured in narrow rows.
_SIZE_FACTOR_PER_MOVIE = 20
# Prevents rounding errors from dropping a valid pair; the final check is exact.
_EPSILON = 1e-6


def find_similar_sets(
    viewers: DataFrame,
    threshold: float,
    min_size: int,
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Return all user pairs with a Jaccard ``similarity`` of at least ``threshold``, along with ``n_common``.

    Each pair has ``user_id < other_user_id``. ``viewers`` must be unique on ``user_id`` and ``movie_id``; users with
    fewer than ``min_size`` movies are excluded. Each join key has at most about ``rows_per_tile`` rows per side.
    """
    viewers = staged(viewers, "viewers")
    users = staged(_assign_set_ids(viewers, min_size), "user-sets")
    distinct_sets = users.filter(F.col("user_id") == F.col("set_id"))
    members = staged(
        viewers.join(distinct_sets, "user_id").select("set_id", "size", "movie_id"),
        "members",
    )

    set_users = users.select("set_id", "user_id")
    similar = (
        _with_similarity(
            staged(
                find_candidate_pairs(members, threshold, rows_per_tile), "candidates"
            ),
            members,
        )
        .filter(F.col("similarity") >= threshold)
        .join(set_users, "set_id")
        .repartition("user_id")
        .join(set_users.toDF("other_set_id", "other_user_id"), "other_set_id")
    )
    identical = _tiled_join(
        users.select("set_id", "user_id", "size"),
        set_users,
        rows_per_tile,
        users.count(),
    )
    identical = identical.filter(F.col("user_id") < F.col("other_user_id"))
    identical = identical.select(
        "user_id",
        "other_user_id",
        F.col("size").alias("n_common"),
        F.lit(1.0).alias("similarity"),
    )
    ordered_ids = {
        "user_id": F.least("user_id", "other_user_id"),
        "other_user_id": F.greatest("user_id", "other_user_id"),
    }
    return (
        similar.select(*identical.columns)
        .withColumns(ordered_ids)
        .unionByName(identical)
    )


def find_candidate_pairs(
    members: DataFrame, threshold: float, rows_per_tile: int = ROWS_PER_TILE
) -> DataFrame:
    """Return the set pairs in ``members`` (``set_id``, ``size``, ``movie_id``) that could reach ``threshold``.

    The smaller set comes first. Each movie in only one of the two sets flips one bit between their bitmaps, so the
    Hamming distance is a lower bound on the size of their symmetric difference.
    """
    estimated_rows = members.count() * _SIZE_FACTOR_PER_MOVIE
    members_with_counts = lookup_join(
        members, staged(members.groupBy("movie_id").count(), "audiences"), ["movie_id"]
    )
    by_set = members_with_counts.repartition(
        estimate_partition_count(members.sparkSession, estimated_rows), "set_id"
    )
    groups = staged(_group_prefixes_by_colour(by_set, threshold), "prefixes")
    smaller, larger = (
        _generate_signatures(groups.filter(F.col("is_larger") == is_larger))
        for is_larger in (False, True)
    )

    size = F.col("size")
    other_size = F.col("other_size")
    is_ordered = (size < other_size) | (
        (size == other_size) & (F.col("set_id") < F.col("other_set_id"))
    )
    bit_diffs = [
        F.bit_count(F.get("bitmap", n).bitwiseXOR(F.get("other_bitmap", n)))
        for n in range(_MOST_WORDS)
    ]
    min_distance = F.greatest(
        other_size - size, sum(F.coalesce(count, F.lit(0)) for count in bit_diffs)
    )
    is_candidate = (
        min_distance
        <= (1 - threshold) / (1 + threshold) * (size + other_size) + _EPSILON
    )
    candidates = _tiled_join(smaller, larger, rows_per_tile, estimated_rows).filter(
        is_ordered & is_candidate
    )
    return candidates.select("set_id", "size", "other_set_id", "other_size").distinct()


def _group_prefixes_by_colour(
    members_with_counts: DataFrame, threshold: float
) -> DataFrame:
    """Group each set's prefix (its rarest ``movies``) by colour, per level and join side, and attach its ``bitmap``.

    Two sets are joined at the ``level`` of the larger one: its size rounded down to a power of two. The level
    determines the number of colours and the bitmap width. If they share ``n`` movies, each has the ``k + 1`` rarest of
    those among its first ``size - n + k + 1``. Levels where a single shared movie may be enough use no colours.
    """
    size = F.col("size")
    level = F.col("level")
    n_colours = F.col("n_colours")
    movie_hash = F.xxhash64("movie_id")
    bit = F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.shiftrightunsigned(movie_hash, 58).cast("int"),
    )
    words = [
        F.bit_xor(F.when(F.col("word") == n, F.col("bit")).otherwise(0))
        for n in range(_MOST_WORDS)
    ]
    sets = (
        members_with_counts.withColumns(
            {"word": F.pmod(movie_hash, F.lit(_MOST_WORDS)), "bit": bit}
        )
        .groupBy("set_id", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "movie_id")))[
                "movie_id"
            ].alias("rarest_first"),
            F.array(*words).alias("words"),
        )
    )

    levels = F.filter(
        F.lit([1 << n for n in range(40)]),
        lambda n: (2 * n > size) & (threshold * n <= size + _EPSILON),
    )
    exploded = sets.withColumn("level", F.explode(levels)).withColumn(
        "is_larger", F.explode(F.lit([False, True]))
    )
    exploded = exploded.filter(~F.col("is_larger") | (level <= size)).withColumns(
        {
            "n_colours": F.floor(F.ceil(threshold * level - _EPSILON) / 2),
            "bitmap": _fold_bitmap(F.col("words"), level),
        }
    )
    overlap_if_smaller = threshold / (1 + threshold) * (size + F.greatest(size, level))
    min_overlap = F.ceil(
        F.when(F.col("is_larger"), threshold * size).otherwise(overlap_if_smaller)
        - _EPSILON
    )
    prefix = F.slice(
        "rarest_first", 1, (size - min_overlap + n_colours + 1).cast("int")
    )
    colour = F.pmod(F.hash("movie_id"), F.greatest(n_colours, F.lit(1))).alias("colour")
    group_cols = ["set_id", "size", "level", "is_larger", "n_colours"]
    groups = exploded.select(
        *group_cols, "bitmap", F.explode(prefix).alias("movie_id")
    ).groupBy(*group_cols, colour)
    groups = groups.agg(
        F.first("bitmap").alias("bitmap"),
        F.sort_array(F.collect_list("movie_id")).alias("movies"),
    )
    return groups.filter((n_colours == 0) | (F.size("movies") > 1)).drop("colour")


def _fold_bitmap(words: Column, level: Column) -> Column:
    """XOR-fold a full-width bitmap down to the width for ``level``."""
    bitmap, width = words, _MOST_WORDS // 2
    while width >= _FEWEST_WORDS:
        word_groups = [
            [words[n] for n in range(offset, _MOST_WORDS, width)]
            for offset in range(width)
        ]
        folded = [
            reduce(lambda acc, word: acc.bitwiseXOR(word), group)
            for group in word_groups
        ]
        bitmap, width = (
            F.when(level <= width * _MOVIES_PER_WORD, F.array(*folded)).otherwise(
                bitmap
            ),
            width // 2,
        )
    return bitmap


def _generate_signatures(groups: DataFrame) -> DataFrame:
    """Generate a ``signature`` for each movie pair in a group, or for each movie if the level has no colours."""
    exploded = groups.select("*", F.posexplode("movies").alias("place", "first"))
    suffix = F.slice("movies", F.col("place") + 2, F.size("movies"))
    pairs = exploded.withColumn(
        "second",
        F.explode(F.when(F.col("n_colours") > 0, suffix).otherwise(F.array("first"))),
    )
    return pairs.select(
        F.hash("level", "first", "second").alias("signature"),
        "set_id",
        "size",
        "bitmap",
    )


def _assign_set_ids(viewers: DataFrame, min_size: int) -> DataFrame:
    """Return each user's set ``size`` and ``set_id``, the lowest user id with the same 128-bit set fingerprint."""
    fingerprint = F.struct(
        *[F.bit_xor(F.xxhash64("movie_id", F.lit(seed))) for seed in range(2)]
    )
    users = viewers.groupBy("user_id").agg(
        F.count("*").alias("size"), fingerprint.alias("fingerprint")
    )
    users = users.filter(F.col("size") >= min_size)
    sets = users.groupBy("fingerprint", "size").agg(F.min("user_id").alias("set_id"))
    return users.join(sets, ["fingerprint", "size"]).select("user_id", "set_id", "size")


def _with_similarity(candidates: DataFrame, members: DataFrame) -> DataFrame:
    movies = members.select("set_id", "movie_id")
    other_movies = movies.withColumnRenamed("set_id", "other_set_id")
    shared_movies = candidates.join(movies, "set_id").join(
        other_movies, other_movies.columns
    )
    overlap_counts = shared_movies.groupBy(*candidates.columns).agg(
        F.count("*").alias("n_common")
    )
    union_size = F.col("size") + F.col("other_size") - F.col("n_common")
    return overlap_counts.withColumn("similarity", F.col("n_common") / union_size)


def _tiled_join(
    left_df: DataFrame, right_df: DataFrame, rows_per_tile: int, n_rows: int
) -> DataFrame:
    """Join two DataFrames whose first columns are a join key and an id, prefixing right-side columns with ``other_``.

    Skewed keys are salted into square tiles, each with its own join key. The partition count is sized for ``n_rows``.
    """
    key, id_col = left_df.columns[:2]
    key_counts = left_df.select(key).union(right_df.select(key)).groupBy(key).count()
    stripe_counts = key_counts.select(
        key, F.ceil(F.col("count") / (2 * rows_per_tile)).alias("stripes")
    )
    skewed_keys = staged(stripe_counts.filter(F.col("stripes") > 1), "crowded-keys")
    n_stripes = F.coalesce("stripes", F.lit(1))
    salt = F.pmod(F.xxhash64(id_col), n_stripes)
    n_partitions = estimate_partition_count(left_df.sparkSession, n_rows)

    def replicate(df: DataFrame, tile: Column) -> DataFrame:
        replicated = lookup_join(df, skewed_keys, [key], "left")
        replicated = replicated.withColumn(
            "stripe", F.explode(F.sequence(F.lit(0), n_stripes - 1))
        )
        return replicated.select(*df.columns, tile.alias("tile")).repartition(
            n_partitions, key, "tile"
        )

    left = replicate(left_df, salt * n_stripes + F.col("stripe"))
    right = replicate(right_df, F.col("stripe") * n_stripes + salt)
    right = right.withColumnsRenamed(
        {name: f"other_{name}" for name in right_df.columns[1:]}
    )
    return left.join(right.hint("merge"), [key, "tile"]).drop(key, "tile")
