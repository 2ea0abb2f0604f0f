"""Report tests: results on small, hand-verifiable inputs and physical plan checks."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter, deque

import pytest

from tests.support import assert_same_rows, after_noon, create_df, get_physical_plan
from twinreel.models import recommender
from twinreel.operators.skew import MIN_SKEWED_ROWS_CONF, ROWS_PER_TASK_CONF
from twinreel.operators.viewing import viewers
from twinreel.plans import affinity, agreement, audience, delivery, movies, quality
from twinreel.plans import queries as plans
from twinreel.schemas import EVENT_SCHEMA, LINE_SCHEMA, MESSAGE_SCHEMA, MOVIE_SCHEMA
from twinreel.session import settings
from twinreel.sources.dataset import Dataset
from twinreel.storage.workspace import staged

DAY = 86_400


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"(?<!Broadcast)Exchange ", plan))


def test_backlog_matches_reference_queue_simulation(spark):
    rng = random.Random(5)
    seconds = [
        rng.choice([0, DAY / 2 - 100]) + rng.randrange(200) / 2 for _ in range(300)
    ] + [9 * DAY]
    arrivals = Counter(int(second // 10) for second in seconds)
    expected = []
    for limit in (1, 7, 500):
        queue, delays, peak_backlog = deque(), [], 0
        for trigger in range(max(arrivals) + 1):
            queue.extend([trigger] * arrivals[trigger])
            peak_backlog = max(peak_backlog, len(queue))
            delays += [
                10 * (trigger - queue.popleft()) for _ in range(min(limit, len(queue)))
            ]
        expected.append(
            (
                limit,
                len(delays),
                sum(delay > 0 for delay in delays),
                peak_backlog,
                max(delays),
            )
        )
    messages = create_df(
        spark,
        [
            (0, offset, after_noon(second), None)
            for offset, second in enumerate(seconds)
        ],
        MESSAGE_SCHEMA,
    )
    assert_same_rows(delivery.simulate_backlog(messages, limits=(1, 7, 500)), expected)


def test_duplicate_files_require_same_lines_in_same_order(spark):
    files = {
        3: "Hab",
        -1: "hab",
        4: "Hba",
        5: "Haab",
        6: "H",
        7: "H",
        8: "Haa",
        9: "Hbb",
        10: "Hab",
    }
    lines = [
        (file_id, line_no, text)
        for file_id, texts in files.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    assert_same_rows(
        agreement.find_duplicate_files(create_df(spark, lines, LINE_SCHEMA)),
        [(3, -1, 2), (10, -1, 2)],
    )


@pytest.mark.parametrize("other_users", [0, 400], ids=["crowded", "ordinary"])
def test_session_continues_when_inactivity_equals_gap_duration(spark, other_users):
    timeline = [
        (1, 0),
        (2, 1_700),
        (1, 1_799),
        (None, 3_599),
        (1, 5_399.5),
        (1, 5_399.5),
    ]
    events = [
        (1, movie, "rate", None, after_noon(second)) for movie, second in timeline
    ]
    events += [(user, 1, None, None, after_noon(0)) for user in range(2, other_users)]
    sessions = audience.sessions(create_df(spark, events, EVENT_SCHEMA)).filter(
        "user_id = 1"
    )
    assert_same_rows(
        sessions,
        [
            (1, 1, after_noon(0), after_noon(3_599), 4, 2, 4),
            (1, 2, after_noon(5_399.5), after_noon(5_399.5), 2, 1, 2),
        ],
    )


def test_frequent_itemsets_of_all_sizes_are_counted_without_rdd_scan(spark):
    rng = random.Random(6)
    baskets = [
        sorted(rng.sample([-3, 2, 9, 10, 11, 100, 2**40], rng.randint(1, 7)))
        for _ in range(60)
    ]
    counts = Counter(
        itemset
        for basket in baskets
        for n in range(2, 8)
        for itemset in itertools.combinations(basket, n)
    )
    events = [
        (user, movie, "watch", None, None)
        for user, basket in enumerate(baskets)
        for movie in basket
    ]
    itemsets = affinity.find_frequent_itemsets(
        create_df(spark, events * 2, EVENT_SCHEMA), min_users=12
    )
    assert_same_rows(
        itemsets,
        [
            (",".join(map(str, ids)), len(ids), n, n / 60)
            for ids, n in counts.items()
            if n >= 12
        ],
    )
    assert "ExistingRDD" not in get_physical_plan(itemsets)


def test_burst_spanning_hour_boundary_is_fully_counted(spark):
    seconds = {1: [-30] * 10 + [29.5] * 10 + [DAY], 2: [-30] * 10 + [30] * 10}
    events = [
        (user, None, None, None, after_noon(second))
        for user in seconds
        for second in seconds[user]
    ]
    assert_same_rows(
        quality.detect_bursts(create_df(spark, events, EVENT_SCHEMA)),
        [(1, 20, after_noon(-30), 21)],
    )


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("decode_messages", 0),
        ("enrich_as_of", 0),
        ("type_means", 1),
        ("dedup_events", 1),
        ("user_movie_matrix", 1),
        ("user_sessions", 1),
    ],
)
@pytest.mark.parametrize("partitions", ["4", "200"])
def test_plans_scan_events_once_with_minimal_shuffles(
    spark, recorded, name, n_shuffles, partitions
):
    with settings(
        spark, {"spark.sql.shuffle.partitions": partitions, MIN_SKEWED_ROWS_CONF: "0"}
    ):
        spark.conf.unset(MIN_SKEWED_ROWS_CONF)
        plan = get_physical_plan(getattr(plans, name)(spark, recorded))
    assert count_shuffles(plan) == n_shuffles
    assert (
        len(
            re.findall(r"FileScan parquet \[[^\]]*(user_id|event_type|msg_value)", plan)
        )
        == 1
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, recorded):
    type_means_plan = get_physical_plan(plans.type_means(spark, recorded))
    assert (
        "ReadSchema: struct<event_type:string,event_payload:float>" in type_means_plan
    )
    assert "EqualTo(event_type,watch)" in get_physical_plan(
        viewers(Dataset(spark, recorded).history())
    )


def test_neighbour_scores_are_not_shuffled(spark, recorded):
    seen = staged(viewers(Dataset(spark, recorded).history()), "seen")
    schema = "movie_id long, neighbours array<struct<id: long, similarity: double>>"
    neighbours = create_df(spark, [(17, [(1, 0.5)])], schema)
    assert (
        count_shuffles(
            get_physical_plan(recommender.recommend_unseen(seen, neighbours))
        )
        == 1
    )


def get_user_shuffle_partition_counts(spark, report_fn) -> list[int]:
    """Return the partition counts of a report's shuffles on user_id, given 6,000 events and 100 rows per task.

    Also assert that the rows-per-task setting does not change the report's output.
    """
    rows = [
        (n // 2, n // 2 % 3, ("watch", "rate")[n % 2], 5.0, after_noon(n))
        for n in range(6_000)
    ]
    events = create_df(spark, rows, EVENT_SCHEMA)
    with settings(spark, {ROWS_PER_TASK_CONF: "100"}):
        result = report_fn(events)
    partition_counts = re.findall(
        r"hashpartitioning\(user_id[^)]*, (\d+)\), REPARTITION_BY_NUM",
        get_physical_plan(result),
    )
    assert_same_rows(result, report_fn(events))
    return list(map(int, partition_counts))


def test_sessions_partition_count_scales_with_event_count(spark):
    assert get_user_shuffle_partition_counts(spark, audience.sessions) == [
        max(60, spark.sparkContext.defaultParallelism)
    ]


def test_ratings_by_progress_partition_count_scales_with_event_count(spark):
    assert get_user_shuffle_partition_counts(spark, movies.ratings_by_progress) == [
        max(60, spark.sparkContext.defaultParallelism)
    ]


def test_rollup_partition_count_scales_with_event_count(spark):
    catalog = create_df(
        spark,
        [(0, "A", 1999, 1.0, "x"), (1, "B", None, 1.0, "X "), (2, "C", 1999, 1.0, "")],
        MOVIE_SCHEMA,
    )
    partition_counts = get_user_shuffle_partition_counts(
        spark, lambda events: movies.language_year_totals(events, catalog)
    )
    assert partition_counts == [max(60, spark.sparkContext.defaultParallelism)]
