"""Operator tests against brute-force results, with sizes chosen to exercise every partitioning path."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    NOON,
    assert_same_rows,
    after_noon,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)
from twinreel.functions import clock
from twinreel.operators import (
    cleaning,
    graph,
    ordered,
    overlap,
    similar_sets,
    skew,
    tile_product,
)
from twinreel.operators.lookup import large_lookup_join, lookup_join
from twinreel.operators.means import compute_filled_means
from twinreel.operators.viewing import stage_viewers
from twinreel.schemas import EVENT_SCHEMA
from twinreel.session import settings

TILINGS = [
    overlap.Tiling(),
    overlap.Tiling(movies_per_block=7),
    overlap.Tiling(4, entries_per_task=60),
]


def generate_ratings(seed):
    """Generate skewed ratings keyed by (user, movie).

    User 0 rates every movie, every user rates movie 0, and movie 1 always gets the same fractional rating.
    """
    rng = random.Random(seed)
    movies = [0, 1, -5, 2**40, *range(10, 30)]
    pairs = [
        (user, movie)
        for user in range(40)
        for movie in movies
        if 0 in (user, movie) or rng.random() < 0.35
    ]
    return {
        (user, movie): 7.3 if movie == 1 else rng.randint(2, 20) / 2
        for user, movie in pairs
    }


def group_users_by_movie(pairs):
    users_by_movie = defaultdict(set)
    for user, movie in pairs:
        users_by_movie[movie].add(user)
    return users_by_movie


def test_stream_time_round_trips_and_exceeds_initial_watermark(spark):
    times = [
        (datetime(1, 1, 1),),
        (datetime(1970, 1, 1),),
        (datetime(2024, 3, 31, 2, 30),),
        (datetime(9999, 12, 31),),
    ]
    instants = create_df(spark, times, "time timestamp_ntz").select(
        clock.to_stream_time(F.col("time")).alias("instant")
    )
    assert_same_rows(instants.select(clock.from_stream_time(F.col("instant"))), times)
    assert instants.filter(F.unix_seconds("instant") <= 0).isEmpty()


def test_imputed_means_include_events_with_null_ids_and_round_half_up(spark):
    rows = [
        (None, 1, "rate", 2.0, NOON),
        (1, 1, "rate", 2.5, NOON),
        (1, 1, "rate", None, None),
    ]
    rows += [
        (1, 1, "watch", None, NOON),
        (1, 1, "pause", 3.0, NOON),
        (1, 1, None, 3.0, NOON),
    ]
    cleaned = cleaning.clean_events(create_df(spark, rows, EVENT_SCHEMA))
    expected = [("rate", 2.5, False), ("rate", 2.3, True)] + [
        (event_type, None, False) for event_type in ("watch", "pause", None)
    ]
    assert_same_rows(
        cleaned.select("event_type", "event_payload", "was_filled"), expected
    )


def test_imputation_supports_custom_event_types(spark):
    events = create_df(
        spark, [(1, 1, "pause", 3.0, NOON), (1, 1, "pause", None, NOON)], EVENT_SCHEMA
    )
    assert_same_rows(
        cleaning.clean_events(events, types=["pause"]).select("event_payload"),
        [(3.0,), (3.0,)],
    )


def test_mean_with_imputed_values_is_exact_at_rounding_boundary(spark):
    events = create_df(
        spark,
        [(1, 1, "rate", payload, NOON) for payload in [None] * 10 + [3.5]],
        EVENT_SCHEMA,
    )
    fill_values = create_df(
        spark, [("rate", 5.7)], "event_type string, fill_value double"
    )
    assert collect_sorted_rows(
        compute_filled_means(events, "user_id", fill_values)
    ) == [(1, "rate", 11, 5.5)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("join", [lookup_join, large_lookup_join])
def test_lookup_is_broadcast_only_within_threshold(spark, join, how):
    facts = create_df(
        spark,
        [(key, n) for n, key in enumerate([7] * 50 + [1, 2, None])],
        "key bigint, n int",
    )
    lookup = create_df(
        spark,
        [(7, "hot"), (1, None), (3, "unused"), (None, "never")],
        "key bigint, label string",
    )
    assert "BroadcastHashJoin" in get_physical_plan(join(facts, lookup, ["key"], how))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16"}):
        salted = join(facts, lookup, ["key"], how)
        assert "Broadcast" not in get_physical_plan(salted)
        assert_same_rows(salted, facts.join(lookup, "key", how))


@pytest.mark.parametrize("join", [lookup_join, large_lookup_join])
def test_lookup_join_spreads_duplicate_rows_across_partitions(spark, join):
    facts = spark.range(0, 3_000, numPartitions=30).select(
        F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id"))
    )
    conf = {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.enabled": "false",
        "shuffle.partitions": "16",
    }
    with settings(spark, {f"spark.sql.{key}": value for key, value in conf.items()}):
        joined = join(facts.toDF("key"), spark.range(3_000).toDF("key"), ["key"])
        partition_sizes = [
            size
            for _, size in collect_sorted_rows(
                joined.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 3_000
    assert max(partition_sizes) < 600


def test_only_skewed_keys_require_splits(spark):
    df = spark.range(3_000).select(
        F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("key")
    )
    splits_by_key = dict(
        collect_sorted_rows(df.select("key", skew.required_splits(df, ["key"])))
    )
    assert splits_by_key[7] == 3
    assert sum(splits_by_key.values()) < 1.1 * len(splits_by_key)


@pytest.mark.parametrize("width", [1, 7, 1000])
@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_windows_match_native_windows(spark, keys, width):
    rng = random.Random(width)
    positions = [None, *rng.sample(range(-100, 100), 120)]
    rows = [
        (rng.choice([1, 1, 2, None]), position, rng.choice([None, *range(9)]))
        for position in positions
    ]
    rows = create_df(spark, rows, "key int, place int, value int")
    window = ordered.SlicedWindow(keys, ["place"], F.floor(F.col("place") / width))
    value = F.col("value")
    native_window = Window.partitionBy(*keys).orderBy("place")
    preceding_window, running_window = (
        native_window.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0)
    )
    for actual, expected in [
        (window.with_previous(rows, value, "result"), F.lag(value).over(native_window)),
        (window.with_next(rows, value, "result"), F.lead(value).over(native_window)),
        (window.with_row_number(rows, "result"), F.row_number().over(native_window)),
        (
            window.with_running_sum(rows, F.nvl(value, F.lit(-1)), "result"),
            F.sum(F.nvl(value, F.lit(-1))).over(running_window),
        ),
        (
            window.with_max_before(rows, value, "result"),
            F.max(value).over(preceding_window),
        ),
    ]:
        assert_same_rows(actual, rows.withColumn("result", expected))


@pytest.mark.parametrize("hot_key", [7, None])
def test_only_skewed_groups_are_split(spark, hot_key):
    uniform_df = spark.range(2_000).select((F.col("id") % 1_000).alias("key"))
    assert skew.detect_skewed_groups(uniform_df, ["key"]) is None
    assert skew.detect_skewed_groups(uniform_df.limit(0), ["key"]) is None

    skewed_df = uniform_df.union(
        spark.range(1_000).select(F.lit(hot_key).cast("bigint"))
    )
    regular_fn, skewed_fn = (
        lambda df, label=label: df.withColumn("way", F.lit(label))
        for label in ("whole", "split")
    )
    result = skew.apply_with_skew_handling(skewed_df, ["key"], regular_fn, skewed_fn)
    assert_same_rows(result.select("key"), skewed_df)
    assert collect_sorted_rows(
        result.filter(F.col("key").eqNullSafe(hot_key)).select("way").distinct()
    ) == [("split",)]
    assert result.filter("way = 'whole'").count() > 1_900


def test_non_skewed_groups_are_shuffled_once(spark):
    df = spark.range(2_000).select(
        (F.col("id") % 500).alias("key"), F.col("id").alias("place")
    )
    window = ordered.SlicedWindow(["key"], ["place"], F.floor(F.col("place") / 10))

    def add_lead_and_row_number(input_df, window):
        return window.with_row_number(
            window.with_next(input_df.distinct(), F.col("place"), "next"), "no"
        )

    assert (
        get_physical_plan(
            ordered.apply_ordered_window(df, window, add_lead_and_row_number)
        ).count("Exchange")
        == 1
    )


def test_sequence_slice_size_is_bounded_with_duplicate_timestamps(spark):
    df = spark.range(400_000).select(
        F.greatest(F.col("id") - 390_000, F.lit(0)).alias("time"), "id"
    )
    numbered, window = ordered.assign_sequence_numbers(
        df.repartition(3), ["time", "id"]
    )
    assert (
        max(
            size
            for _, size in collect_sorted_rows(numbered.groupBy(window.slice).count())
        )
        <= 65_536
    )
    assert (
        window.with_row_number(numbered, "no").filter("no = id + 1").count() == 400_000
    )


def test_dense_index_has_no_gaps(spark):
    ids = create_df(spark, [(n * 2**33,) for n in range(-200, 200)] * 2, "id bigint")
    assert_same_rows(
        ordered.dense_index(ids, "id", "no").select("no"),
        [(index,) for index in range(1, 401)],
    )


@pytest.mark.parametrize(
    ("slice_seconds", "block_bits"), [(1, 0), (10, 2), (10_000, 12)]
)
def test_as_of_join_finds_the_latest_change(
    spark, monkeypatch, slice_seconds, block_bits
):
    monkeypatch.setattr(ordered, "_CHANGE_BLOCK_BITS", block_bits)
    rng = random.Random(slice_seconds)
    changes = [
        (key, after_noon(second), rng.choice([None, 1, 2]))
        for key in range(30)
        for second in rng.sample(range(99), 9)
    ]
    changes += [
        (30, after_noon(rng.randrange(99)), rng.randrange(3)) for _ in range(150)
    ]
    events = [
        (rng.choice([1, 30, rng.randrange(33)]), after_noon(rng.randrange(-5, 110)))
        for _ in range(900)
    ]
    joined = ordered.as_of_join(
        create_df(spark, events, "key int, time timestamp_ntz"),
        create_df(spark, changes, "key int, since timestamp_ntz, value int"),
        "key",
        "time",
        "since",
        slice_seconds,
    )
    expected = [
        (
            key,
            time,
            *max(
                (c[1:] for c in changes if c[0] == key and c[1] <= time),
                default=(None, None),
            ),
        )
        for key, time in events
    ]
    assert_same_rows(joined.select("key", "time", "change.*"), expected)


@pytest.mark.parametrize("tiling", TILINGS)
def test_shared_viewer_counts_match_set_intersections(spark, tiling):
    users = group_users_by_movie(generate_ratings(1))
    expected = [
        (a, b, len(users[a] & users[b]), len(users[a]), len(users[b]))
        for a, b in itertools.permutations(users, 2)
        if len(users[a] & users[b]) >= 5
    ]
    pairs = overlap.count_shared_viewers(
        create_df(spark, generate_ratings(1), "user_id bigint, movie_id bigint"),
        5,
        tiling,
    )
    assert_same_rows(
        pairs.select(*overlap.PAIR_COLUMNS, "n_common", "n_viewers", "other_n_viewers"),
        expected,
    )


@pytest.mark.parametrize("tiling", TILINGS)
def test_rating_correlations_match_numpy(spark, monkeypatch, tiling):
    monkeypatch.setattr(tile_product, "_PRODUCTS_PER_CHUNK", 11)
    ratings = generate_ratings(2)
    users = group_users_by_movie(ratings)
    expected = []
    for a, b in itertools.permutations(users, 2):
        x, y = (
            [ratings[user, movie] for user in sorted(users[a] & users[b])]
            for movie in (a, b)
        )
        if len(x) >= 5 and len(set(x)) > 1 and len(set(y)) > 1:
            expected.append((a, b, len(x), float(np.corrcoef(x, y)[0, 1])))
    ratings_df = create_df(
        spark,
        [(*pair, r) for pair, r in ratings.items()],
        "user_id bigint, movie_id bigint, rating float",
    )
    assert_same_rows(overlap.rating_correlations(ratings_df, 5, tiling), expected)


@pytest.mark.parametrize(
    ("threshold", "rows_per_tile"), [(0.5, 1_000), (0.5, 3), (0.1, 1_000), (0.8, 1_000)]
)
def test_similar_sets_match_brute_force_jaccard(spark, threshold, rows_per_tile):
    rng = random.Random(3)
    movie_pools = [rng.sample(range(-50, 300), 20) for _ in range(8)]
    sets = {
        user: set(rng.sample(movie_pools[user % 8], rng.randint(8, 20)))
        for user in range(-10, 70)
    }
    sets.update({2**40 + i: set(movie_pools[0]) for i in range(40)})
    expected = {
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in itertools.combinations(
            sorted(user for user in sets if len(sets[user]) >= 10), 2
        )
    }
    expected = {pair for pair in expected if pair[3] >= threshold}
    viewers = create_df(
        spark,
        [(user, movie) for user in sets for movie in sets[user]],
        "user_id bigint, movie_id bigint",
    )
    assert_same_rows(
        similar_sets.find_similar_sets(viewers, threshold, 10, rows_per_tile), expected
    )


def test_candidate_pairs_exclude_sets_sharing_only_popular_movies(spark):
    sets = {
        user: [*range(4), *range(100 * user, 100 * user + 6)] for user in range(1, 400)
    }
    sets[400] = [*sets[7], *range(50_000, 50_010)]
    members = [
        (user, len(movies), movie) for user, movies in sets.items() for movie in movies
    ]
    members = create_df(spark, members, "set_id bigint, size bigint, movie_id bigint")
    assert_same_rows(
        similar_sets.find_candidate_pairs(members, 0.5), [(7, 10, 400, 20)]
    )


def test_candidate_generation_prunes_random_overlaps_in_small_catalog(spark):
    rng = random.Random(4)
    members = [
        (user, 40, movie) for user in range(600) for movie in rng.sample(range(200), 40)
    ]
    members = create_df(spark, members, "set_id bigint, size bigint, movie_id bigint")
    assert similar_sets.find_candidate_pairs(members, 0.5).count() < 600


@pytest.mark.parametrize("threshold", [0.3, 0.5])
def test_similar_sets_are_found_across_all_sizes(spark, threshold):
    rng, sets = random.Random(5), {}
    for size in (1, 2, 3, 4, 7, 8, 15, 16, 31, 32, 33, 64, 130, 300):
        pool = rng.sample(range(2_000), 3 * size)
        for subset in (
            pool[:size],
            pool[: 2 * size],
            pool[size:],
            pool[size // 3 : size + size // 3],
            pool,
        ):
            sets[len(sets)] = set(subset)
    pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in itertools.combinations(sets, 2)
    ]
    expected = [
        (a, b, n_common, n_common / n_union)
        for a, b, n_common, n_union in pairs
        if n_common / n_union >= threshold
    ]
    viewers = create_df(
        spark,
        [(user, movie) for user in sets for movie in sets[user]],
        "user_id bigint, movie_id bigint",
    )
    assert_same_rows(similar_sets.find_similar_sets(viewers, threshold, 1), expected)


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param([], id="no edges"),
        pytest.param([(0, 1, 1), (1, 0, 1), (2, 0, 1)], id="a trap that alternates"),
        pytest.param(
            [
                (a, b, 1 + a * b % 7)
                for a in range(9)
                for b in range(12)
                if (a + 2 * b) % 5 == 0
            ],
            id="mixed",
        ),
    ],
)
def test_pagerank_matches_closed_form_solution(spark, monkeypatch, edges):
    monkeypatch.setattr(graph, "_MOVES_PER_ROW", 5)
    n_nodes = 14
    weights = np.zeros((n_nodes, n_nodes))
    for source, target, weight in edges:
        weights[source, target] = weight
    damped_transitions = (
        0.85 * weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
    )
    scores = np.linalg.solve(np.eye(n_nodes) - damped_transitions.T, np.ones(n_nodes))
    ranks = graph.pagerank(
        spark.range(n_nodes).toDF("node"),
        create_df(spark, edges, "source long, target long, weight long"),
    )
    assert_same_rows(ranks, enumerate((scores / scores.sum()).tolist()), tolerance=1e-7)


def test_pagerank_spreads_hub_edges_across_partitions(spark, monkeypatch):
    clustered_dfs = []
    original_clustered = graph.clustered
    monkeypatch.setattr(graph, "_MOVES_PER_ROW", 10)
    monkeypatch.setattr(
        graph,
        "clustered",
        lambda *args: clustered_dfs.append(original_clustered(*args))
        or clustered_dfs[0],
    )
    edges = [
        edge
        for node in range(1, 200)
        for edge in ((0, node, 1), (node, 0, 1), (node, node // 2, 1))
    ]
    graph.pagerank(
        spark.range(200).toDF("node"),
        create_df(spark, edges, "source long, target long, weight long"),
        0.1,
    )
    assert (
        clustered_dfs[0]
        .filter("source = 0")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def test_pagerank_supports_extreme_node_ids(spark):
    nodes = create_df(spark, [(-(2**63),), (1 - 2**63,)], "node bigint")
    ranks = graph.pagerank(
        nodes, create_df(spark, [], "source long, target long, weight long")
    )
    assert_same_rows(ranks, nodes.withColumn("pagerank", F.lit(0.5)))


def test_connected_components_of_long_chain_star_and_pair(spark):
    components = {100: range(100, 300), -40: range(-40, 0), 2**40: [2**40, 2**41]}
    edges = [
        *itertools.pairwise(components[100]),
        *[(-1, leaf) for leaf in range(-40, -1)],
        tuple(components[2**40]),
    ]
    edges = create_df(
        spark, edges + [edge[::-1] for edge in edges], "source bigint, target bigint"
    )
    expected = [
        (node, min_node) for min_node, nodes in components.items() for node in nodes
    ]
    assert_same_rows(graph.connected_components(edges), expected)


def test_long_tail_movies_do_not_inflate_user_replication_across_tiles(
    spark, monkeypatch
):
    row_counts, original_shares = [], overlap._shares
    monkeypatch.setattr(
        overlap,
        "_shares",
        lambda tile_inputs, limit: row_counts.append(tile_inputs.count())
        or original_shares(tile_inputs, limit),
    )
    rows = [
        (user, movie) for user in range(120) for movie in (*range(8), 100 + user // 3)
    ]
    pairs = overlap.count_shared_viewers(
        create_df(spark, rows, "user_id bigint, movie_id bigint"), 3, overlap.Tiling(8)
    )
    assert pairs.count() == 8 * 7 + 2 * 8 * 40
    assert row_counts == [3 * 120]


def test_only_oversized_tiles_are_sharded(spark):
    tile_sizes = [(0, 450, 450), *[(n, 1, 1) for n in range(1, 51)]]
    tile_inputs = create_df(
        spark, tile_sizes, "tile long, left_size int, right_size int"
    )
    n_tasks, n_shards, _ = overlap._shares(tile_inputs, entries_per_task=100)
    assert n_tasks == 10
    assert_same_rows(
        tile_inputs.select("tile", n_shards), [(0, 9), *[(n, 1) for n in range(1, 51)]]
    )


def test_tile_input_has_flat_arrays_and_no_duplicate_blocks(spark, monkeypatch):
    original_multiply = overlap.multiply_tile

    def validate_and_multiply(tile, moments, min_common):
        for row in tile.to_pylist():
            assert (
                sorted(row["left"]["movie_id"]) == [[0, 1], [2, 3]][row["left_block"]]
            )
            assert (row["right"] is None) == (row["left_block"] == row["right_block"])
        return original_multiply(tile, moments, min_common)

    monkeypatch.setattr(overlap, "multiply_tile", validate_and_multiply)
    viewers = create_df(
        spark,
        [(user, movie) for user in range(3) for movie in range(4)],
        "user_id bigint, movie_id bigint",
    )
    pairs = overlap.count_shared_viewers(viewers, 3, overlap.Tiling(2)).select(
        *overlap.PAIR_COLUMNS, "n_common"
    )
    assert_same_rows(
        pairs,
        [
            (movie, other, 3)
            for movie in range(4)
            for other in range(4)
            if movie != other
        ],
    )


@pytest.mark.parametrize(("n_users", "n_tasks"), [(150, 3), (450, 9)])
def test_staged_viewers_partition_count_scales_with_event_count(
    spark, monkeypatch, n_users, n_tasks
):
    monkeypatch.setattr("twinreel.session._MOST_ROWS_PER_PARTITION", 100)
    pairs = [(user, user % 7) for user in range(n_users)]
    viewers = stage_viewers(
        create_df(
            spark, [(*pair, "watch", None, None) for pair in pairs * 2], EVENT_SCHEMA
        )
    )
    assert len(viewers.inputFiles()) == n_tasks
    assert_same_rows(viewers, pairs)
