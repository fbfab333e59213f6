"""Predict whether a search will result in a click."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, count_if, expr, lit

from playledger.functions.measures import coalesce_zero
from playledger.functions.text import normalize_text
from playledger.models.probability import fit_probability, log_odds
from playledger.operators.frames import lookup
from playledger.session import materialize

# Smoothing weight of the prior click rate for each grouping key, as a pseudo-count of searches.
_PRIOR_SEARCHES = {"query": 3, "device": 100, "customer_id": 30}


def predict_clicks(searches: DataFrame, titles: DataFrame, cutoff: date) -> DataFrame:
    """Predict `click_probability` for each search after `cutoff` that has a known outcome.

    The features are whether the query matches a catalog title and the historical click rates of
    the query, device and customer. `baseline` is the query's unsmoothed historical click rate.
    """
    title_queries = titles.select(
        normalize_text("title").alias("query"), lit(1).alias("names_title")
    )
    labelled_searches = searches.dropna(subset="clicked").select(
        "event_date",
        "search_id",
        "clicked",
        "customer_id",
        normalize_text("query").alias("query"),
        coalesce(normalize_text("device"), lit("")).alias("device"),
        (col("event_date") <= cutoff).alias("earlier"),
    )
    examples = materialize(
        lookup(labelled_searches, title_queries.distinct(), "query").fillna(
            0, subset="names_title"
        )
    )
    train_df = examples.filter("earlier")
    for key in ("names_title", *_PRIOR_SEARCHES):
        click_counts = train_df.groupBy(key).agg(
            count("*").alias(f"{key}_searches"),
            count_if("clicked").alias(f"{key}_clicks"),
        )
        examples = lookup(examples, materialize(click_counts), key)

    global_rate = train_df.agg(avg(col("clicked").cast("int"))).first()[0] or 0.0
    global_prior = lit(min(max(global_rate, 0.01), 0.99))
    priors = {
        "query": _smoothed_click_rate("names_title", global_prior, 1),
        "device": global_prior,
        "customer_id": global_prior,
    }
    rate_logits = [
        log_odds(_smoothed_click_rate(key, priors[key], weight))
        for key, weight in _PRIOR_SEARCHES.items()
    ]
    probability = fit_probability(
        examples.filter("earlier"), [*rate_logits, col("names_title")], "clicked"
    )
    baseline = coalesce(col("query_clicks") / col("query_searches"), lit(global_rate))
    return examples.filter("NOT earlier").select(
        "event_date",
        "search_id",
        "clicked",
        probability.alias("click_probability"),
        baseline.alias("baseline"),
    )


def _smoothed_click_rate(key: str, prior: Column, prior_weight: int) -> Column:
    """Return the historical click rate for a row's `key`, smoothed toward `prior`.

    Training rows are excluded from their own counts (leave-one-out) to avoid target leakage.
    """
    clicks = coalesce_zero(f"{key}_clicks") - expr("INT(earlier AND clicked)")
    searches = coalesce_zero(f"{key}_searches") - expr("INT(earlier)")
    return (clicks + prior_weight * prior) / (searches + prior_weight)
