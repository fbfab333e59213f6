"""Tests comparing the generic operators with brute-force Python reference implementations."""

from collections import Counter
from datetime import timedelta
from itertools import combinations, pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, floor

from playledger.operators.graphs import page_rank, with_components
from playledger.operators.percentiles import exact_percentiles
from playledger.operators.ranking import with_running_total
from playledger.operators.sequences import (
    pair_consecutive_events,
    join_following_events,
    merge_intervals,
    with_next_event_time,
)
from playledger.operators.similarity import find_nearest_titles, count_shared_viewers
from playledger.operators.spelling import (
    join_best_prefix_match,
    fuzzy_join_names,
    build_single_edit_edges,
)
from tests import brute_force
from tests.rows import minutes_after_noon, collect_sorted, create_df


@pytest.fixture(autouse=True)
def several_partitions(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def generate_timestamped_rows(seed, count):
    rng = Random(seed)
    return [
        (rng.choice("aaab"), minutes_after_noon(rng.randrange(-90, 90) * 5), i)
        for i in range(count)
    ]


def test_pairs_consecutive_events_across_time_buckets(spark):
    events = (
        generate_timestamped_rows(1, 300)
        + [("a", None, -1), ("alone", minutes_after_noon(0), -2)]
        + [("c", minutes_after_noon(0), -3)] * 3
    )
    df = create_df(spark, "key STRING, time TIMESTAMP_NTZ, id INT", events)
    pairs_df = pair_consecutive_events(df, ["key"], "time", ["id"])
    sorted_events = sorted(event for event in events if event[1])
    expected = sorted((a[2], b[2]) for a, b in pairwise(sorted_events) if a[0] == b[0])
    assert (
        collect_sorted(pairs_df.selectExpr("earlier.id AS a", "later.id AS b"))
        == expected
    )


def test_following_events_window_bounds_are_inclusive(spark):
    probes = generate_timestamped_rows(2, 100)
    events = generate_timestamped_rows(3, 100)
    window = timedelta(minutes=30)
    args = (
        create_df(spark, "key STRING, since TIMESTAMP_NTZ, probe INT", probes),
        create_df(
            spark,
            "key STRING, time TIMESTAMP_NTZ, event INT",
            [*events, ("a", None, -1)],
        ),
        ["key"],
        "since",
        "time",
        window,
    )
    matches = sorted(
        (probe, time, event)
        for (key, since, probe), (other_key, time, event) in product(probes, events)
        if key == other_key and since <= time <= since + window
    )
    assert (
        collect_sorted(join_following_events(*args), "probe", "time", "event")
        == matches
    )
    next_time_by_probe = dict.fromkeys(range(100)) | {
        probe: time for probe, time, _ in reversed(matches)
    }
    assert collect_sorted(with_next_event_time(*args), "probe", "time") == list(
        next_time_by_probe.items()
    )


def test_merge_intervals_max_gap_is_inclusive(spark):
    minutes = [
        (0, 0),
        (180, 180),
        (360.5, 2000),
        (500, 510),
        (2180, 2180),
        (2400, 2400),
    ]
    intervals = [
        ("a", minutes_after_noon(start), minutes_after_noon(end), 1)
        for start, end in minutes
    ] + [("b", minutes_after_noon(90), minutes_after_noon(90), 5)]
    df = create_df(
        spark,
        "key STRING, first TIMESTAMP_NTZ, last TIMESTAMP_NTZ, size INT",
        intervals,
    )
    assert collect_sorted(
        merge_intervals(df, "key", "first", "last", "size", timedelta(hours=3))
    ) == [
        ("a", minutes_after_noon(0), minutes_after_noon(180), 2),
        ("a", minutes_after_noon(360.5), minutes_after_noon(2180), 3),
        ("a", minutes_after_noon(2400), minutes_after_noon(2400), 1),
        ("b", minutes_after_noon(90), minutes_after_noon(90), 5),
    ]


def test_percentiles_are_exact(spark):
    rng = Random(4)
    sizes = (1, 2, 100, 777)
    groups = {
        size: sorted(rng.randrange(-300, 300) for _ in range(size)) for size in sizes
    }
    values = [
        (size, value) for size, group in groups.items() for value in (*group, None)
    ]
    df = create_df(spark, "size INT, value INT", values)
    bins = floor(col("value") / 50)
    result_df = exact_percentiles(df, ["size"], "value", [1, 50, 99, 100], bins)
    assert collect_sorted(result_df) == [
        (size, *np.percentile(group, [1, 50, 99, 100], method="inverted_cdf"))
        for size, group in groups.items()
    ]


def test_running_totals_continue_across_range_partitions(spark):
    df = spark.range(500).selectExpr("id", "id % 7 AS value")
    result_df = with_running_total(df, [desc("value"), "id"], "value")
    sorted_ids = sorted(range(500), key=lambda i: (-(i % 7), i))
    expected = zip(range(1, 501), sorted_ids, np.cumsum([i % 7 for i in sorted_ids]))
    assert collect_sorted(result_df, "position", "id", "running_total") == list(
        expected
    )


def test_connected_components_handle_long_chains_and_hubs(spark):
    rng = Random(5)
    edges = [
        *pairwise(range(70)),
        *((199, leaf) for leaf in range(100, 199)),
        *((rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)),
        (80, 80),
    ]
    result_df = with_components(
        spark.range(300), "id", create_df(spark, "a LONG, b LONG", edges)
    )
    assert dict(collect_sorted(result_df)) == brute_force.connected_components(
        range(300), edges
    )


@pytest.mark.parametrize(
    "edges",
    [
        {("a", "b"): 1},
        {("a", "b"): 9, ("b", "a"): 1, ("c", "a"): 1}
        | {("c", "end"): 30, ("x", "y"): 1, ("y", "c"): 2},
    ],
    ids=["one edge", "trap and dead end"],
)
def test_page_rank_matches_reference_within_tolerance(spark, edges):
    rows = [(*pair, weight) for pair, weight in edges.items()]
    ranked_df = page_rank(
        create_df(spark, "source STRING, target STRING, weight LONG", rows)
    )
    scores = dict(collect_sorted(ranked_df, "node", "score"))
    assert scores == pytest.approx(brute_force.page_rank(edges), rel=5e-4)
    assert sum(scores.values()) == pytest.approx(1, abs=1e-12)


def generate_edge_case_texts(seed, count):
    rng = Random(seed)
    short_texts = {
        "".join(rng.choices("ab é🍿", k=rng.randrange(8))) for _ in range(count)
    }
    suffixes = rng.sample(["", "a", "ab", "ba", "abc"], 3)
    return sorted(short_texts | {"x" * 300 + suffix for suffix in suffixes})


@pytest.mark.parametrize("edits", [1, 2])
def test_fuzzy_join_finds_all_matches_within_edit_distance(spark, edits):
    texts = generate_edge_case_texts(6, 250)
    names = generate_edge_case_texts(7, 150)
    result_df = fuzzy_join_names(
        create_df(spark, "text STRING", list(zip(texts))),
        "text",
        create_df(spark, "name STRING", list(zip(names))),
        "name",
        edits,
    )
    distances = [
        (*pair, brute_force.edit_distance(*pair, edits))
        for pair in product(texts, names)
    ]
    assert collect_sorted(result_df.distinct()) == [
        row for row in distances if row[2] <= edits
    ]


def test_prefix_join_selects_top_ranked_completion(spark):
    texts = generate_edge_case_texts(11, 250)
    names = generate_edge_case_texts(12, 150)
    result_df = join_best_prefix_match(
        create_df(spark, "text STRING", list(zip(texts))),
        "text",
        create_df(spark, "name STRING", list(zip(names))),
        "name",
        best=[desc("name")],
    )
    pairs = [
        (text, name) for text, name in product(texts, names) if name.startswith(text)
    ]
    assert dict(collect_sorted(result_df)) == {
        text: name for text, name in pairs if text not in ("", name)
    }


def test_single_edit_edges_are_valid_and_preserve_connected_components(spark):
    texts = [text for text in generate_edge_case_texts(8, 700) if len(text) > 3]
    edges = collect_sorted(
        build_single_edit_edges(create_df(spark, "text STRING", list(zip(texts))))
    )
    reference_edges = [
        pair
        for pair in combinations(texts, 2)
        if brute_force.edit_distance(*pair, 1) == 1
    ]
    assert {tuple(sorted(edge)) for edge in edges} <= set(reference_edges)
    assert brute_force.connected_components(
        texts, edges
    ) == brute_force.connected_components(texts, reference_edges)


@pytest.mark.parametrize("block_size", [7, 10_000])
def test_shared_viewer_counts_are_exact_for_any_block_size(spark, settings, block_size):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    rng = Random(9)
    catalog = [f"t{i}" for i in range(30)] + ["～", "🍿"]
    baskets = [catalog] + [rng.sample(catalog, rng.randrange(1, 6)) for _ in range(60)]
    rows = [
        (content_id, str(i))
        for i, basket in enumerate(baskets)
        for content_id in basket
    ]
    result_df = count_shared_viewers(
        create_df(spark, "content_id STRING, customer_id STRING", rows), block_size
    )
    expected = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    assert collect_sorted(result_df) == sorted(
        (*pair, count) for pair, count in expected.items()
    )


@pytest.mark.parametrize("block_size", [4, 100])
def test_nearest_titles_are_exact_for_any_block_size(spark, block_size):
    rng = Random(10)
    vectors = {
        f"t{n}": [float(rng.randrange(-3, 4)) for _ in range(3)] for n in range(20)
    }
    df = create_df(
        spark, "content_id STRING, vector ARRAY<DOUBLE>", list(vectors.items())
    )
    expected = []
    for content_id, vector in sorted(vectors.items()):
        candidate_ids = vectors.keys() - {content_id}
        ranked = sorted(
            (-np.dot(vector, vectors[other_id]), other_id) for other_id in candidate_ids
        )
        expected += [
            (content_id, rank, other_id)
            for rank, (_, other_id) in enumerate(ranked[:3], 1)
        ]
    result_df = find_nearest_titles(df, 3, block_size)
    assert (
        collect_sorted(result_df, "content_id", "position", "other_content_id")
        == expected
    )
