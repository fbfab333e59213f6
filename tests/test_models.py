"""Tests for model holdout accuracy, data leakage and behaviour with insufficient data."""

import json
from datetime import date
from itertools import product
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from playledger.definitions import get_definition_names
from playledger.models import queries
from playledger.models.clicks import predict_clicks
from playledger.models.forecast import forecast_views
from playledger.models.lapses import predict_lapses
from playledger.models.search_topics import intent_topics
from playledger.models.tastes import cluster_tastes
from playledger.models.title_vectors import learn_title_vectors
from playledger.named_queries import get_named_queries
from playledger.operators.similarity import find_nearest_titles
from playledger.reports.playback import title_transitions
from playledger.reports.queries import unmet_query_title_match
from playledger.reports.search import with_variant_group
from playledger.sources.tables import SourceTables
from tests.awkward_tables import generate_edge_case_rows, write_tables
from tests.brute_force import area_under_roc
from tests.comparing import run_reference_query
from tests.rows import (
    minutes_after_noon,
    collect_sorted,
    create_df,
    play,
    search,
    subscriber,
    title,
)

LAST_TRAINING_DAY = date(2025, 3, 17)


def as_pandas(df):
    return df.toArrow().to_pandas()


def split_by_date(events):
    is_training = events.event_date <= LAST_TRAINING_DAY
    return events[is_training], events[~is_training]


def test_recommendations_ignore_holdout_views(spark, awkward_tables, tmp_path):
    rows = generate_edge_case_rows()
    max_date = max(row["event_date"] for row in rows["watch_events"])
    rows["watch_events"] = [
        row for row in rows["watch_events"] if (max_date - row["event_date"]).days >= 14
    ]
    customer_id = rows["subscribers"][0]["customer_id"]
    content_id = rows["titles"][0]["content_id"]
    rows["watch_events"].append(
        play(
            "other", customer_id=customer_id, content_id=content_id, event_date=max_date
        )
    )
    recommendations = [
        collect_sorted(queries.title_recommendations(spark, folder).drop("score"))
        for folder in (awkward_tables, write_tables(tmp_path, rows))
    ]
    assert recommendations[0] and recommendations[0] == recommendations[1]


def test_click_model_auc_exceeds_historical_ctr_baseline(spark, sample_tables):
    searches_pdf = run_reference_query("normalized_searches", sample_tables).dropna(
        subset="clicked"
    )
    train_pdf, test_pdf = split_by_date(searches_pdf.astype({"clicked": bool}))
    ctr_by_query = train_pdf.groupby("query").clicked.mean()
    baseline_scores = (
        test_pdf["query"].map(ctr_by_query).fillna(train_pdf.clicked.mean())
    )
    scored_pdf = as_pandas(queries.search_click_prediction(spark, sample_tables))
    assert (len(scored_pdf), scored_pdf.clicked.sum()) == (
        len(test_pdf),
        test_pdf.clicked.sum(),
    )
    baseline_auc = area_under_roc(baseline_scores, test_pdf.clicked)
    assert (
        area_under_roc(scored_pdf.click_probability, scored_pdf.clicked)
        > baseline_auc + 0.03
    )


def test_predictions_ignore_outcomes_after_training_cutoff(spark, sample_tables):
    tables = SourceTables(spark, sample_tables)
    is_training = col("event_date") <= LAST_TRAINING_DAY

    def collect_predictions(views_df, searches_df):
        lapses_df = predict_lapses(views_df, searches_df, LAST_TRAINING_DAY).select(
            "lapse_probability"
        )
        scored_df = predict_clicks(searches_df, tables.titles, LAST_TRAINING_DAY)
        clicks_df = scored_df.select("click_probability")
        forecast_df = forecast_views(views_df, LAST_TRAINING_DAY, 14).select(
            "forecast_views"
        )
        return [
            value
            for df in (lapses_df, clicks_df, forecast_df)
            for (value,) in collect_sorted(df)
        ]

    flipped_labels_df = tables.searches.withColumn(
        "clicked", col("clicked") == is_training
    )
    actual = collect_predictions(tables.views.where(is_training), flipped_labels_df)
    assert actual == pytest.approx(
        collect_predictions(tables.views, tables.searches), rel=1e-9
    )


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    watched = {"ann": "x", "bob": "xx", "cai": "xyy", "dee": "xxyyyy", "eve": "y"}
    rows = [
        (name, category)
        for name, categories in watched.items()
        for category in categories
    ]
    members_df, clusters_df = cluster_tastes(
        create_df(spark, "customer_id STRING, category STRING", rows)
    )
    assert collect_sorted(clusters_df, "size") == [(1,), (2,), (2,)]
    assert collect_sorted(members_df, "distance") == [(0.0,)] * 5


def test_titles_with_shared_session_context_are_nearest_neighbours(spark, tmp_path):
    rng, groups = Random(0), "abc"
    plays = [
        play(
            f"{session}-{step}",
            session_id=str(session),
            content_id=f"{groups[session % 3]}{rng.randrange(12)}",
            event_ts=minutes_after_noon(step * 20),
        )
        for session, step in product(range(150), range(4))
    ]
    plays += [
        play("no time", content_id="a0", event_ts=None),
        play("no session", session_id=None),
    ]
    catalog = [title(f"{group}{i}") for group, i in product(groups, range(12))]
    rows = {
        "watch_events": plays,
        "titles": [*catalog, title("drama")],
        "subscribers": [subscriber("ann")],
    }
    neighbours = collect_sorted(
        queries.similar_title_vectors(spark, write_tables(tmp_path, rows), k=3)
    )
    assert len(neighbours) == 3 * len(catalog)
    assert all(
        content_id[0] == other_id[0] and content_id != other_id
        for content_id, _, other_id, _ in neighbours
    )


def test_title_neighbours_are_stable_across_partition_counts_and_seeds(
    spark, sample_tables, settings
):
    views_df = SourceTables(spark, sample_tables).views

    def find_neighbours(num_partitions, seed):
        settings({"spark.sql.shuffle.partitions": num_partitions})
        return set(
            collect_sorted(
                find_nearest_titles(learn_title_vectors(views_df, seed=seed), 10)
            )
        )

    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    baseline = find_neighbours("2", 0)
    repartitioned = find_neighbours("5", 0)
    reseeded = find_neighbours("2", 1)
    assert baseline == repartitioned
    assert len(
        {row[:2] for row in baseline} & {row[:2] for row in reseeded}
    ) > 0.95 * len(baseline)
    linked_ids = {
        content_id
        for pair in collect_sorted(title_transitions(views_df), "source", "target")
        for content_id in pair
    }
    assert {row[0] for row in baseline} == linked_ids


def test_missing_title_topics_meet_customer_threshold_and_exclude_catalog_variants(
    spark, sample_tables
):
    topics_df = queries.search_intent_topics(spark, sample_tables)
    topics_pdf = as_pandas(
        with_variant_group(spark.createDataFrame(topics_df.toArrow()))
    )
    matched_pdf = as_pandas(unmet_query_title_match(spark, sample_tables)).dropna(
        subset="content_id"
    )
    catalog_queries = topics_pdf[
        topics_pdf["query"].isin(matched_pdf["query"])
    ].canonical_query
    missing_pdf = topics_pdf[topics_pdf.intent == "missing_title"]
    assert len(missing_pdf) > 0 and missing_pdf.topic_customers.min() >= 3
    assert not missing_pdf.canonical_query.isin(catalog_queries).any()


def test_unmet_searches_are_grouped_by_intent(spark, tmp_path):
    catalog = [title(f"h{i}", category="Horror") for i in range(5)]
    catalog.append(title("harbor", title="Harbor Lights"))
    clicks = [
        search(f"c{n}", query="scary stuff", result_content_id=f"h{n}")
        for n in range(5)
    ]
    long_query = (
        "the very long and quite made up saga of the moon patrol, part the seventeenth"
    )
    expected = {
        long_query: long_query,
        long_query.replace("quite", "quie"): long_query,
        "harbr ligt": "Drama titles not found",
        "harbr ligts": "Drama titles not found",
        "harbor l": "Drama titles not found",
        "something scary": "More Horror",
        "something scry": "More Horror",
        "old horrror films": "More Horror",
        "moon patrol": "moon patrol",
        "moon patrl": "moon patrol",
        "moon pa": "moon patrol",
        "\t🍿": "Scattered requests",
    }
    customer_queries = [("ann", query) for query in expected]
    customer_queries += [
        ("bob", "Moon Patrol"),
        ("cai", "moon patrol "),
        ("bob", long_query),
        ("cai", long_query),
    ]
    unmet_searches = [
        search(
            str(i), customer_id=name, query=query, clicked=None, result_content_id=None
        )
        for i, (name, query) in enumerate(customer_queries)
    ]
    customers = [subscriber(name) for name in ("ann", "bob", "cai")]
    rows = {
        "search_events": clicks + unmet_searches,
        "titles": catalog,
        "subscribers": customers,
    }
    tables = SourceTables(spark, write_tables(tmp_path, rows))
    topics_pdf = as_pandas(intent_topics(tables.searches, tables.titles)).set_index(
        "query"
    )
    assert dict(topics_pdf.topic) == expected
    assert list(topics_pdf.loc["moon patrl", "topic_searches":]) == [
        5,
        3,
        "moon, patrol, pa, patrl",
    ]


@pytest.mark.parametrize(
    "name", sorted(get_named_queries().keys() - get_definition_names())
)
def test_empty_input_returns_no_rows(spark, empty_tables, name):
    assert collect_sorted(get_named_queries()[name](spark, empty_tables)) == []
