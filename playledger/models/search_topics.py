"""Group unmatched searches into topics for content acquisition."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    contains,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    format_string,
    length,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    when,
)

from playledger.functions.text import normalize_text
from playledger.operators.frames import lookup, union_all
from playledger.operators.products import with_normalized_query, with_title_names
from playledger.operators.ranking import top_k
from playledger.operators.spelling import join_best_prefix_match, fuzzy_join_names
from playledger.reports import search
from playledger.session import materialize, run_concurrently

# Minimum clicked titles in a category, and share of a word's clicks, to map the word to it.
MIN_TITLES, MIN_SHARE = 5, 0.6
# Minimum distinct customers for a phrase to become its own topic.
MIN_CUSTOMERS = 3
NUM_KEYWORDS = 5

_TOPIC_KEYS = ["intent", "topic"]


def intent_topics(
    searches: DataFrame, titles: DataFrame, min_length: int = 6
) -> DataFrame:
    """Assign a `topic` to each unmatched query, with the topic's search and customer counts.

    The `intent` is the first of these to match the query, falling back to its canonical phrase if
    the query is misspelled or incomplete:

    - `in_catalog`: a fuzzy or prefix match for a title. A search problem, not a content gap.
    - `genre`: contains a word that maps to a category. Indicates demand for that category.
    - `missing_title`: several customers search for it by name.
    - `long_tail`: none of the above.

    Text shorter than `min_length` must match exactly, because a single edit or truncation would
    produce a different word. There is no maximum length.
    """
    unmatched = search.filter_unmatched_searches(with_normalized_query(searches))
    demand = materialize(
        unmatched.groupBy("query", "customer_id").agg(count("*").alias("searches"))
    )
    queries = materialize(
        demand.groupBy("query").agg(F.sum("searches").alias("searches"))
    )
    steps = [
        partial(_with_phrase, queries, min_length),
        partial(_label_matched_queries, queries, searches, titles, min_length),
    ]
    query_phrases, query_labels = run_concurrently(
        titles.sparkSession, lambda step: materialize(step()), steps
    )
    labelled = materialize(_resolve_labels(query_phrases, query_labels, demand))

    topic_demand = lookup(demand, labelled.select("query", *_TOPIC_KEYS), "query")
    topic_totals = topic_demand.groupBy(*_TOPIC_KEYS).agg(
        F.sum("searches").alias("topic_searches"),
        count_distinct("customer_id").alias("topic_customers"),
    )
    return lookup(
        labelled,
        topic_totals.join(_extract_keywords(labelled), _TOPIC_KEYS, "left"),
        _TOPIC_KEYS,
    )


def category_words(searches: DataFrame, titles: DataFrame) -> DataFrame:
    """Learn a `word` to `category` mapping from clicks, with the click count as `evidence`.

    Words contained in the clicked title's name are ignored, since they only identify that title.
    Words in a category's own name are seeded with enough evidence to qualify without clicks.
    """
    clicks = with_normalized_query(searches.filter("clicked")).select(
        _explode_distinct_words("query"), col("result_content_id").alias("content_id")
    )
    title_clicks = with_title_names(
        clicks.groupBy("word", "content_id").count(), titles
    )
    observed = title_clicks.filter(
        ~contains(normalize_text("title"), "word")
    ).withColumn("titles", lit(1))
    seed_words = (
        titles.select("category")
        .distinct()
        .select("*", _explode_distinct_words(normalize_text("category")))
    )
    priors = seed_words.withColumns(dict.fromkeys(["count", "titles"], lit(MIN_TITLES)))
    counts = (
        union_all([observed, priors])
        .groupBy("word", "category")
        .agg(F.sum("count").alias("evidence"), F.sum("titles").alias("titles"))
    )
    share = col("evidence") / F.sum("evidence").over(Window.partitionBy("word"))
    meets_thresholds = (col("share") >= MIN_SHARE) & (col("titles") >= MIN_TITLES)
    return (
        counts.withColumn("share", share)
        .filter(meets_thresholds)
        .select("word", "category", "evidence")
    )


def _with_phrase(queries: DataFrame, min_length: int) -> DataFrame:
    """Add each query's canonical `phrase`: its most common spelling, with prefixes completed."""
    variants = materialize(search.with_variant_group(queries, (min_length, math.inf)))
    canonical = variants.filter("query = canonical_query")
    phrases = canonical.selectExpr(
        "query AS phrase", "group_searches AS phrase_searches"
    )
    eligible_queries = canonical.filter(length("query") >= min_length)
    prefixes = eligible_queries.select("canonical_query", "group_searches")
    order_by = [desc("phrase_searches"), "phrase"]
    completions = join_best_prefix_match(
        prefixes,
        "canonical_query",
        phrases.filter("phrase_searches > 1"),
        "phrase",
        order_by,
    ).filter("phrase_searches > group_searches")
    joined = lookup(
        variants, completions.select("canonical_query", "phrase"), "canonical_query"
    )
    return joined.select(
        *queries.columns, coalesce("phrase", "canonical_query").alias("phrase")
    )


def _label_matched_queries(
    queries: DataFrame, searches: DataFrame, titles: DataFrame, min_length: int
) -> DataFrame:
    """Assign a `label` to each query that directly matches a title or a category."""
    title_names = titles.select("content_id", normalize_text("title").alias("name"))
    eligible_queries = queries.select("query").filter(length("query") >= min_length)
    fuzzy_matches = search.with_nearest_title(queries, titles).filter(
        "content_id IS NOT NULL"
    )
    prefix_matches = join_best_prefix_match(
        eligible_queries, "query", title_names, "name", best=["content_id"]
    )
    genre_matches = _match_genres(queries, category_words(searches, titles), min_length)

    def build_labels(
        rank: int, matches: DataFrame, intent: str, topic_template: str
    ) -> DataFrame:
        label = _label_struct(
            intent, format_string(topic_template, "category"), col("category")
        )
        return matches.select("query", lit(rank).alias("rank"), label.alias("label"))

    candidates = [
        build_labels(
            1,
            with_title_names(fuzzy_matches, titles),
            "in_catalog",
            "%s titles not found",
        ),
        build_labels(2, genre_matches, "genre", "More %s"),
        build_labels(
            3,
            with_title_names(prefix_matches, titles),
            "in_catalog",
            "%s titles not found",
        ),
    ]
    return top_k(union_all(candidates), 1, ["rank"], per=["query"]).drop("position")


def _resolve_labels(
    query_phrases: DataFrame, query_labels: DataFrame, demand: DataFrame
) -> DataFrame:
    """Resolve each query's final `intent`, `topic` and `category`.

    A phrase is in the catalog if any variant fuzzy-matches a title, or if at least half of its
    searches are title prefixes. Only customers of unlabelled variants count toward a missing title.
    """
    variants = materialize(query_phrases.join(query_labels, "query", "left"))
    unlabelled = lookup(
        demand.drop("searches"), variants.filter("label IS NULL"), "query", "inner"
    )
    customer_counts = unlabelled.groupBy("phrase").agg(
        count_distinct("customer_id").alias("askers")
    )
    catalog_filter = "FILTER (WHERE label.intent = 'in_catalog')"
    is_in_catalog = expr(
        f"min(rank) = 1 OR 2 * sum(searches) {catalog_filter} >= sum(searches)"
    )
    best_label = expr(f"min_by(label, (rank, -searches, query)) {catalog_filter}")
    phrases = (
        variants.groupBy("phrase")
        .agg(
            expr("max(label) FILTER (WHERE query = phrase) AS phrase_label"),
            when(is_in_catalog, best_label).alias("variant_label"),
        )
        .join(customer_counts, "phrase", "left")
    )
    enriched = lookup(variants, phrases, "phrase")
    label = coalesce(
        "label",
        "phrase_label",
        "variant_label",
        when(
            col("askers") >= MIN_CUSTOMERS,
            _label_struct("missing_title", col("phrase")),
        ),
        _label_struct("long_tail", lit("Scattered requests")),
    )
    return enriched.withColumn("label", label).select("query", "searches", "label.*")


def _label_struct(intent: str, topic: Column, category: Column | None = None) -> Column:
    fields = {"intent": intent, "topic": topic, "category": category}
    return struct(
        *[lit(value).cast("string").alias(name) for name, value in fields.items()]
    )


def _match_genres(
    queries: DataFrame, word_categories: DataFrame, min_length: int
) -> DataFrame:
    """Map queries to the category of their best-matching word; longer words may have one typo."""
    tokens = queries.select("query", _explode_distinct_words("query")).toDF(
        "query", "typed"
    )
    matches = fuzzy_join_names(
        tokens.select("typed").distinct(), "typed", word_categories, "word", edits=1
    )
    matches = matches.filter((col("distance") == 0) | (length("word") >= min_length))
    order_by = ["distance", desc("evidence"), "category"]
    best_matches = top_k(
        lookup(tokens, matches, "typed", "inner"), 1, order_by, per=["query"]
    )
    return best_matches.select("query", "category")


def _extract_keywords(labelled: DataFrame) -> DataFrame:
    words = labelled.select("*", _explode_distinct_words("query"))
    word_counts = words.groupBy(*_TOPIC_KEYS, "word").agg(
        F.sum("searches").alias("uses")
    )
    top_words = top_k(
        word_counts, NUM_KEYWORDS, [desc("uses"), "word"], per=_TOPIC_KEYS
    )
    sorted_words = sort_array(collect_list(struct("position", "word")))["word"]
    return top_words.groupBy(*_TOPIC_KEYS).agg(
        array_join(sorted_words, ", ").alias("topic_keywords")
    )


def _explode_distinct_words(text: Column | str) -> Column:
    words = regexp_extract_all(text, lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return explode(array_distinct(words)).alias("word")
