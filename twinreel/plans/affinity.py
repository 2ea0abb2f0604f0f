"""Movie affinity reports based on audience overlap, rating correlation and watch order."""

from __future__ import annotations

import itertools
import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinreel.functions.events import has_timestamp
from twinreel.functions.numbers import round_for_ranking
from twinreel.operators.graph import connected_components, pagerank
from twinreel.operators.lookup import lookup_join
from twinreel.operators.overlap import (
    PAIR_COLUMNS,
    viewer_union_size,
    jaccard,
    rating_correlations,
    count_shared_viewers,
)
from twinreel.operators.ranking import top_per_group
from twinreel.operators.viewing import (
    get_latest_ratings,
    stage_viewers,
    count_watch_transitions,
    filter_watches,
)
from twinreel.session import estimate_partition_count, create_literal_df
from twinreel.storage.workspace import staged

_ITEMSET_SCHEMA = "movie_ids string, set_size int, n_users bigint, support double"


def audience_neighbours(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each movie's nearest neighbours by Jaccard similarity of their audiences."""
    pairs = count_shared_viewers(stage_viewers(events)).select(
        *PAIR_COLUMNS, "n_common", jaccard().alias("similarity")
    )
    return top_per_group(
        pairs, ["movie_id"], [F.desc("similarity"), "other_movie_id"], top_n
    )


def rating_neighbours(
    events: DataFrame, top_n: int = 10, min_raters: int = 5
) -> DataFrame:
    """Return each movie's nearest neighbours by rating correlation, keeping only positive correlations."""
    score = round_for_ranking(F.col("correlation"))
    pairs = rating_correlations(
        staged(get_latest_ratings(events), "ratings"), min_raters
    ).filter(score > 0)
    return top_per_group(
        pairs, ["movie_id"], [score.desc(), F.desc("n_common"), "other_movie_id"], top_n
    )


def successors(events: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the movies most often watched right after each movie, with their share of its outgoing transitions."""
    transitions = count_watch_transitions(events)
    top_transitions = top_per_group(
        transitions, ["movie_id"], [F.desc("n_steps"), "next_movie_id"], top_n
    )
    joined = top_transitions.join(
        _sum_transitions(transitions, "movie_id", "steps_out"), "movie_id"
    )
    return joined.withColumn("step_share", F.col("n_steps") / F.col("steps_out")).drop(
        "steps_out"
    )


def compute_centrality(events: DataFrame) -> DataFrame:
    """Compute each watched movie's PageRank in the transition graph and its incoming and outgoing transition counts."""
    transitions = staged(count_watch_transitions(events), "steps")
    nodes = staged(
        filter_watches(events)
        .filter(has_timestamp())
        .select(F.col("movie_id").alias("node"))
        .distinct(),
        "movies",
    )
    ranks = pagerank(
        nodes, transitions.toDF("source", "target", "weight")
    ).withColumnRenamed("node", "movie_id")
    for endpoint_col, output_col in (
        ("next_movie_id", "steps_in"),
        ("movie_id", "steps_out"),
    ):
        ranks = ranks.join(
            _sum_transitions(transitions, endpoint_col, output_col), "movie_id", "left"
        )
    return ranks.fillna(0, ["steps_in", "steps_out"])


def cluster_movies(
    events: DataFrame, min_overlap: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Cluster movies into connected components by audience overlap, e.g. series. Unlinked movies are singletons."""
    has_min_overlap = (
        F.col("n_common") * min_overlap.denominator
        >= viewer_union_size() * min_overlap.numerator
    )
    edges = staged(
        count_shared_viewers(stage_viewers(events))
        .filter(has_min_overlap)
        .select(*PAIR_COLUMNS),
        "links",
    )
    clusters = connected_components(edges.toDF("source", "target")).toDF(
        "movie_id", "cluster_id"
    )
    clusters = clusters.join(
        clusters.groupBy("cluster_id").agg(F.count("*").alias("cluster_size")),
        "cluster_id",
    )
    clusters = clusters.join(
        edges.groupBy("movie_id").agg(F.count("*").alias("n_links")), "movie_id"
    )
    watched_movies = filter_watches(events).select("movie_id").distinct()
    return watched_movies.join(clusters, "movie_id", "left").select(
        "movie_id",
        F.coalesce("cluster_id", "movie_id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def find_frequent_itemsets(
    events: DataFrame, min_support: Fraction = Fraction(2, 100), min_users: int = 8
) -> DataFrame:
    """Find all sets of two or more movies co-watched by at least ``min_users`` users and ``min_support`` of viewers.

    A user's basket contains only individually frequent movies. Their number is at most 1 / ``min_support`` times the
    mean number of movies per user, which bounds the largest basket.

    Each pass extends the itemsets by one movie, in id order, until none is frequent. Each itemset carries the remaining
    ``items`` its viewers watched, pruned to its frequent extensions, and identical baskets are merged.
    """
    spark = events.sparkSession
    pairs = stage_viewers(events)
    n_pairs, n_viewers = pairs.agg(F.count("*"), F.count_distinct("user_id")).first()
    min_count = max(min_users, math.ceil(min_support * n_viewers))
    if min_count > n_viewers:
        return create_literal_df(spark, [], _ITEMSET_SCHEMA)

    frequent_movies = (
        pairs.groupBy("movie_id").count().filter(F.col("count") >= min_count)
    )
    filtered_pairs = lookup_join(
        pairs,
        frequent_movies,
        ["movie_id"],
        "left_semi",
        lookup_rows=n_pairs // min_count,
    )
    # Each movie in a basket produces its own projected basket, so the workload is much larger than the pair count.
    n_partitions = estimate_partition_count(
        spark, n_pairs * math.ceil(n_pairs / n_viewers)
    )
    baskets = (
        filtered_pairs.repartition(n_partitions, "user_id")
        .groupBy("user_id")
        .agg(F.collect_list("movie_id").alias("items"))
    )
    baskets = baskets.select(
        F.lit("").alias("prefix"), "items", F.lit(1).alias("n_users")
    )

    itemsets = create_literal_df(spark, [], _ITEMSET_SCHEMA)
    n_users = F.sum("n_users").alias("n_users")
    for set_size in itertools.count(2):
        baskets = _project_baskets(baskets, n_partitions)
        new_itemsets = (
            baskets.withColumn("movie_id", F.explode("items"))
            .groupBy("prefix", "movie_id")
            .agg(n_users)
        )
        new_itemsets = staged(
            new_itemsets.filter(F.col("n_users") >= min_count), "sets"
        )
        if new_itemsets.isEmpty():
            return itemsets
        movie_ids = F.concat("prefix", F.col("movie_id").cast("string"))
        itemsets = itemsets.union(
            new_itemsets.select(
                movie_ids, F.lit(set_size), "n_users", F.col("n_users") / n_viewers
            )
        )
        extensions = staged(
            new_itemsets.groupBy("prefix").agg(
                F.collect_list("movie_id").alias("endings")
            ),
            "endings",
        )
        baskets = lookup_join(
            baskets, extensions.filter(F.size("endings") > 1), ["prefix"]
        )
        baskets = baskets.select(
            "prefix", F.array_intersect("items", "endings").alias("items"), "n_users"
        )


def _project_baskets(baskets: DataFrame, n_partitions: int) -> DataFrame:
    """Project each basket on each of its ``items``: append the item to ``prefix`` and keep only higher item ids."""
    baskets = baskets.filter(F.size("items") > 1).withColumn(
        "items", F.sort_array("items")
    )
    merged = baskets.repartition(n_partitions, "prefix", "items").groupBy(
        "prefix", "items"
    )
    merged = staged(merged.agg(F.sum("n_users").alias("n_users")), "baskets")
    return merged.select("*", F.posexplode("items").alias("place", "item")).select(
        F.concat("prefix", F.col("item").cast("string"), F.lit(",")).alias("prefix"),
        F.slice("items", F.col("place") + 2, F.size("items")).alias("items"),
        "n_users",
    )


def _sum_transitions(
    transitions: DataFrame, endpoint_col: str, output_col: str
) -> DataFrame:
    return transitions.groupBy(F.col(endpoint_col).alias("movie_id")).agg(
        F.sum("n_steps").alias(output_col)
    )
