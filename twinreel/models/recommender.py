"""Item-based collaborative filtering: a user's candidates are the nearest neighbours of the movies they watched.

Cost scales with the number of watched user-movie pairs. The full user-movie cross product is never scored.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinreel.functions.numbers import round_for_ranking, sum_where
from twinreel.operators.lookup import lookup_join
from twinreel.operators.ordered import SlicedWindow
from twinreel.operators.overlap import PAIR_COLUMNS, cosine, count_shared_viewers
from twinreel.operators.ranking import top_per_group
from twinreel.operators.viewing import USER_MOVIE_KEY
from twinreel.session import estimate_partition_count
from twinreel.storage.tables import SnapshotTable
from twinreel.storage.workspace import staged

TOP_K = 10
NUM_NEIGHBOURS = 20
# Fallback score of the most popular movie, kept well below any meaningful similarity.
_POPULARITY_WEIGHT = 1e-3
_IDS_PER_SLICE_BITS = 16
_VOTES_SCHEMA = "array<struct<movie_id: bigint, vote: double>>"


def nearest_neighbours(
    seen: DataFrame, similarity: Column, n_neighbours: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Return each movie's ``n_neighbours`` most similar movies by shared viewers, as a ``neighbours`` array."""
    pairs = count_shared_viewers(seen).select(
        *PAIR_COLUMNS, similarity.alias("similarity")
    )
    nearest = top_per_group(
        pairs, ["movie_id"], [F.desc("similarity"), "other_movie_id"], n_neighbours
    )
    return nearest.groupBy("movie_id").agg(
        F.collect_list(F.struct("other_movie_id", "similarity")).alias("neighbours")
    )


def popularity_ranks(seen: DataFrame) -> DataFrame:
    """Assign each movie a 1-based ``popularity_rank`` by descending viewer count, breaking ties by lowest id."""
    negated_counts = seen.groupBy("movie_id").agg(
        (-F.count("*")).alias("fewer_viewers")
    )
    id_slice = F.shiftright("movie_id", _IDS_PER_SLICE_BITS).alias("ids")
    window = SlicedWindow(
        [], ["fewer_viewers", "movie_id"], F.struct("fewer_viewers", id_slice)
    )
    return window.with_row_number(negated_counts, "popularity_rank").drop(
        "fewer_viewers"
    )


def recommend_unseen(
    seen: DataFrame,
    neighbours: DataFrame,
    top_k: int = TOP_K,
    popularity: DataFrame | None = None,
) -> DataFrame:
    """Return each user's ``top_k`` unseen movies by ``score``, the summed similarity to their watched movies.

    If ``popularity`` is given, popular movies get a small extra score so that they backfill short lists.
    ``seen`` must hold distinct pairs, which bounds the rows per user by the number of movies. It is shuffled once, by
    user, so the much larger set of exploded candidates is aggregated and ranked within each partition.
    """
    pairs = seen.repartition(
        estimate_partition_count(seen.sparkSession, seen.count() * NUM_NEIGHBOURS),
        "user_id",
    )
    # Mark watched movies with a null ``vote`` so they can be filtered out without an anti join.
    score_arrays = [F.array(F.struct("movie_id", F.lit(None))), F.col("neighbours")]
    if popularity is not None:
        numbered = pairs.withColumn(
            "row_no",
            F.row_number().over(Window.partitionBy("user_id").orderBy("movie_id")),
        )
        pairs = lookup_join(
            numbered, _popular_candidates_by_row(popularity, top_k), ["row_no"], "left"
        )
        score_arrays.append(F.col("popular"))
    pairs = lookup_join(
        pairs, neighbours.select("movie_id", "neighbours"), ["movie_id"], "left"
    )
    all_scores = F.concat(
        *[
            F.coalesce(arr.cast(_VOTES_SCHEMA), F.array().cast(_VOTES_SCHEMA))
            for arr in score_arrays
        ]
    )

    candidates = pairs.select("user_id", F.inline(all_scores)).groupBy(*USER_MOVIE_KEY)
    scored = candidates.agg(
        F.sum("vote").alias("score"), F.max(F.col("vote").isNull()).alias("is_seen")
    )
    unseen = scored.filter(~F.col("is_seen")).drop("is_seen")
    return top_per_group(
        unseen,
        ["user_id"],
        [round_for_ranking(F.col("score")).desc(), "movie_id"],
        top_k,
    )


def _popular_candidates_by_row(popularity: DataFrame, top_k: int) -> DataFrame:
    """Build a lookup of ``popular`` fallback candidates, keyed by per-user row number.

    A user with n rows gets the n + ``top_k`` most popular movies, so enough remain after excluding watched movies.
    """
    rank = F.col("popularity_rank")
    candidate = F.struct("movie_id", (_POPULARITY_WEIGHT / rank).alias("vote"))
    grouped = popularity.groupBy(F.greatest(rank - top_k, F.lit(1)).alias("row_no"))
    return grouped.agg(F.collect_list(candidate).alias("popular"))


class NeighbourModel:
    """A persisted recommender holding each movie's nearest neighbours, plus its popularity rank as a fallback."""

    def __init__(self, spark: SparkSession, path: str):
        neighbours_type = "array<struct<other_movie_id: bigint, similarity: double>>"
        self.table = SnapshotTable(
            spark,
            path,
            f"movie_id bigint, popularity_rank bigint, neighbours {neighbours_type}",
        )

    def train(self, seen: DataFrame) -> None:
        """Train on distinct watched user-movie pairs and save the result as a new version."""
        self.table.replace(
            popularity_ranks(seen).join(
                nearest_neighbours(seen, cosine()), "movie_id", "left"
            )
        )

    def recommend(
        self, seen: DataFrame, top_k: int = TOP_K, version: int | None = None
    ) -> DataFrame:
        """Recommend ``top_k`` unseen movies per user in ``seen``, or fewer if the model has no more unseen movies."""
        model = self.table.read(version)
        recommendations = recommend_unseen(seen, model, top_k, popularity=model)
        return recommendations.withColumn("score", round_for_ranking(F.col("score")))


def evaluate_popularity_baseline(
    first_watches: DataFrame, is_early: Column, top_k: int = TOP_K
) -> DataFrame:
    """Compute per-user holdout recall and NDCG of recommending the training period's most popular unseen movies.

    ``first_watches`` has one row per user-movie pair, and ``is_early`` selects the training rows. Recommendations are
    never materialised: a held-out movie's rank for a user is its popularity rank minus the number of higher-ranked
    movies they watched in the training period.
    """
    pairs = staged(
        first_watches.select(*USER_MOVIE_KEY, is_early.alias("is_early")),
        "first-watches",
    )
    popularity = staged(popularity_ranks(pairs.filter("is_early")), "popularity")
    preceding_window = (
        Window.partitionBy("user_id")
        .orderBy("popularity_rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    user_rank = F.col("popularity_rank") - F.count_if("is_early").over(preceding_window)
    ranked = lookup_join(pairs, popularity, ["movie_id"], "left").withColumn(
        "place", user_rank
    )

    is_hit = ~F.col("is_early") & (F.col("place") <= top_k)
    users = ranked.groupBy("user_id").agg(
        F.count_if("is_early").alias("n_early"),
        F.count_if(~F.col("is_early")).alias("n_later"),
        F.count_if(is_hit).cast("int").alias("n_hits"),
        sum_where(is_hit, 1 / F.log2(F.col("place") + 1)).alias("gain"),
    )
    ideal_dcgs = list(
        itertools.accumulate(1 / math.log2(rank + 1) for rank in range(1, top_k + 1))
    )
    ideal_dcg = F.element_at(
        F.lit(ideal_dcgs), F.least("n_later", F.lit(top_k)).cast("int")
    )
    return users.filter((F.col("n_early") > 0) & (F.col("n_later") > 0)).select(
        "user_id",
        "n_later",
        "n_hits",
        (F.col("n_hits") / F.col("n_later")).alias("recall"),
        (F.col("gain") / ideal_dcg).alias("ndcg"),
    )
