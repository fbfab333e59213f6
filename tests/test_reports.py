"""Test reports that have no SQL definition against brute-force results and error bounds."""

from collections import Counter
from itertools import combinations

import pytest

from playledger.definitions import render_definition
from playledger.quality.queries import quarantine_review_sample
from playledger.quality.triage import sample_rejects
from playledger.reports import queries, sketches
from playledger.schemas import WATCH
from tests import brute_force
from tests.comparing import run_reference_query, run_sql
from tests.rows import collect_sorted


@pytest.fixture(params=["awkward_tables", "sample_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_unmet_queries_match_nearest_title_by_edit_distance(spark, tables):
    searches = run_reference_query("normalized_searches", tables)
    titles = run_sql(
        "SELECT lower(trim(title, ' ')), content_id FROM titles", tables
    ).to_pandas()
    catalog = [(title, set(title), content_id) for title, content_id in titles.values]
    expected = []
    for query, count in Counter(
        searches[searches.result_category.isna()]["query"]
    ).items():
        query_chars = set(query)
        distance, content_id = min(
            (
                (brute_force.edit_distance(query, title, 2), content_id)
                for title, title_chars, content_id in catalog
                if len(query_chars ^ title_chars) <= 4
            ),
            default=(3, None),
        )
        match_type = "misspelled" if distance else "in_catalog"
        match = (
            (content_id, distance, match_type)
            if distance <= 2
            else (None, None, "catalog_gap")
        )
        expected.append((query, count, *match))
    assert collect_sorted(queries.unmet_query_title_match(spark, tables)) == sorted(
        expected
    )


def test_variant_groups_are_connected_components_at_edit_distance_one(spark, tables):
    counts = Counter(run_reference_query("normalized_searches", tables)["query"])
    candidates = [query for query in counts if 6 <= len(query) <= 60]
    edges = [
        pair
        for pair in combinations(candidates, 2)
        if brute_force.edit_distance(*pair, 1) == 1
    ]
    groups = {}
    for query, component in brute_force.connected_components(counts, edges).items():
        groups.setdefault(component, []).append(query)
    expected = [
        (
            query,
            counts[query],
            max(sorted(group), key=counts.get),
            len(group),
            sum(map(counts.get, group)),
        )
        for group in groups.values()
        for query in group
    ]
    assert collect_sorted(queries.query_variant_groups(spark, tables)) == sorted(
        expected
    )


def test_frequent_queries_are_found_within_error_bounds(spark, tables):
    counts = Counter(run_reference_query("normalized_searches", tables)["query"])
    actual = collect_sorted(queries.approx_frequent_queries(spark, tables))
    error_bound = counts.total() / 1000
    assert {query for query in counts if counts[query] >= 2 * error_bound} <= {
        row[0] for row in actual
    }
    for query, estimate, total in actual:
        assert total == counts.total()
        assert counts[query] >= error_bound >= abs(estimate - counts[query])


def test_sketches_stay_within_error_bounds_beyond_capacity(spark):
    events_df = spark.range(600_000).selectExpr(
        "STRING(id % 200000 + 100000 * (id DIV 400000)) AS customer_id",
        "IF(id < 400000, 'a', 'b') AS category",
        "'live' AS content_id",
        "date_add(DATE '2025-01-01', INT(id % 7)) AS event_date",
        "IF(id % 500 = 0, 'listed', IF(id % 1002 = 1, 'rare', STRING(id))) query",
    )
    viewers_df = sketches.viewers_per_period(sketches.daily_viewer_sketches(events_df))
    assert (
        collect_sorted(viewers_df, "viewers_estimate")
        == [(pytest.approx(300_000, rel=0.05),)] * 2
    )
    assert collect_sorted(sketches.audience_overlap(events_df)) == [
        ("a", "b", pytest.approx(300_000, rel=0.05), pytest.approx(100_000, rel=0.1))
    ]
    frequent_queries = collect_sorted(sketches.frequent_queries(events_df))
    assert frequent_queries == [("listed", pytest.approx(1200, abs=600), 600_000)]


def test_review_sample_covers_every_stratum(spark, tables):
    strata = {}
    for row in run_sql(render_definition("event_outcomes"), tables).to_pylist():
        if row["rejection_reason"]:
            events = strata.setdefault((row["feed"], row["rejection_reason"]), set())
            events.add((row["event_date"], row["record_id"]))
    sample = collect_sorted(quarantine_review_sample(spark, tables))
    assert {row[:2] for row in sample} == set(strata)
    for stratum, events in strata.items():
        sampled_rows, sample_size = [row for row in sample if row[:2] == stratum], min(
            25, len(events)
        )
        assert [row[2] for row in sampled_rows] == list(range(1, sample_size + 1))
        assert len(events & {row[3:5] for row in sampled_rows}) == sample_size
        assert {row[5:] for row in sampled_rows} == {
            (len(events), len(events) / sample_size)
        }


def test_review_sample_is_uniform_and_deterministic_per_seed(spark):
    rejected_df = spark.range(4000).selectExpr(
        "'reason' AS rejection_reason",
        "DATE '2025-01-01' AS event_date",
        "STRING(id) AS event_id",
    )

    def sample_ids(df, seed):
        return [
            int(row[0])
            for row in collect_sorted(sample_rejects(df, WATCH, 400, seed), "record_id")
        ]

    sample = sample_ids(rejected_df, 1)
    assert (
        sample
        == sample_ids(rejected_df.repartition(7), 1)
        != sample_ids(rejected_df, 2)
    )
    bucket_counts = Counter(record_id // 1000 for record_id in sample)
    assert all(70 <= count <= 130 for count in bucket_counts.values())
