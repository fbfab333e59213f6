"""Entry points that train and apply each model on a store or a folder of source tables.

Predictive models hold out the last days of the event log. Model and baseline holdout metrics are
logged and written to `evaluation.json` in a new folder under the session's shared folder.
"""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playledger.models.clicks import predict_clicks
from playledger.models.forecast import forecast_views
from playledger.models.lapses import HORIZON, predict_lapses
from playledger.models.probability import area_under_roc
from playledger.models.recommendations import Recommender
from playledger.models.search_topics import intent_topics
from playledger.models.tastes import cluster_tastes
from playledger.models.title_vectors import learn_title_vectors
from playledger.operators.periods import get_latest_date
from playledger.operators.similarity import find_nearest_titles
from playledger.plans.released import open_tables
from playledger.schemas import SEARCH, WATCH
from playledger.session import new_temp_path
from playledger.sources.files import Folder
from playledger.sources.parquet import overwrite_and_read

log = logging.getLogger(__name__)

HOLDOUT_PERIOD = timedelta(days=14)


def title_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen titles per customer and report hit rate against a popularity baseline."""
    tables = open_tables(spark, data_dir)
    folder = new_temp_path(spark, "recommendations")
    is_train = col("event_date") <= _get_cutoff_date(
        tables.events(WATCH), HOLDOUT_PERIOD
    )
    model = Recommender(tables.views.filter(is_train), tables.titles)
    recommendations = overwrite_and_read(model.personal(), f"{folder}/lists")
    hit_rates = model.hit_rates(
        tables.views.filter(~is_train), recommendations, model.popular()
    )
    _report_metric(spark, folder, "hit rate", *hit_rates)
    return recommendations


def lapse_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each viewer's probability of no views for three weeks, with idle days as the baseline."""
    tables = open_tables(spark, data_dir)
    folder = new_temp_path(spark, "lapses")
    cutoff = _get_cutoff_date(tables.events(WATCH), HORIZON)
    predictions = overwrite_and_read(
        predict_lapses(tables.views, tables.searches, cutoff), f"{folder}/scores"
    )
    _report_auc(
        predictions, folder, "lapsed", model="lapse_probability", baseline="days_idle"
    )
    return predictions


def search_click_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict click probability per held-out search, with the query's past click rate as the baseline."""
    tables = open_tables(spark, data_dir)
    folder = new_temp_path(spark, "clicks")
    cutoff = _get_cutoff_date(tables.events(SEARCH), HOLDOUT_PERIOD)
    predictions = overwrite_and_read(
        predict_clicks(tables.searches, tables.titles, cutoff), f"{folder}/scores"
    )
    _report_auc(
        predictions, folder, "clicked", model="click_probability", baseline="baseline"
    )
    return predictions.drop("baseline")


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast two weeks of daily views per category, with its recent daily mean as the baseline."""
    tables = open_tables(spark, data_dir)
    folder = new_temp_path(spark, "forecast")
    cutoff = _get_cutoff_date(tables.events(WATCH), HOLDOUT_PERIOD)
    forecast = overwrite_and_read(
        forecast_views(tables.views, cutoff, HOLDOUT_PERIOD.days), f"{folder}/views"
    )
    mae_exprs = [
        f"avg(abs({prefix}_views - actual_views))"
        for prefix in ("forecast", "baseline")
    ]
    _report_metric(
        spark, folder, "mean absolute error", *forecast.selectExpr(*mae_exprs).first()
    )
    return forecast


def taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into six segments by category mix, and store segment sizes and mean profiles."""
    assignments, clusters = cluster_tastes(open_tables(spark, data_dir).views)
    overwrite_and_read(clusters, new_temp_path(spark, "taste_clusters"))
    return assignments


def similar_title_vectors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Store a vector per title and return each title's `k` nearest neighbours by cosine similarity."""
    vectors = learn_title_vectors(open_tables(spark, data_dir).views)
    neighbours = find_nearest_titles(
        overwrite_and_read(vectors, new_temp_path(spark, "title_vectors")), k
    )
    return neighbours.select("content_id", "position", "other_content_id", "similarity")


def search_intent_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each zero-result query to a topic: a genre, a missing title or a search fault."""
    tables = open_tables(spark, data_dir)
    return intent_topics(tables.searches, tables.titles)


def _get_cutoff_date(events: DataFrame, held_out: timedelta) -> date:
    return (get_latest_date(events) or date.today()) - held_out


def _report_auc(
    rows: DataFrame, folder: str, outcome: str, model: str, baseline: str
) -> None:
    aucs = [area_under_roc(rows, score_col, outcome) for score_col in (model, baseline)]
    _report_metric(rows.sparkSession, folder, "area under the ROC curve", *aucs)


def _report_metric(
    spark: SparkSession,
    folder: str,
    measure: str,
    model: float | None,
    baseline: float | None,
) -> None:
    evaluation = {"measure": measure, "model": model, "baseline": baseline}
    Folder(spark, folder).add_json("evaluation.json", evaluation)
    log.info(
        "held-out %s: model %s, baseline %s (%s)", measure, model, baseline, folder
    )
