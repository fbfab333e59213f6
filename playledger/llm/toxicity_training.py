"""Train a toxicity model's lexicon, allowlist and weights on labelled documents.

Word counting and feature extraction run in Spark. The data fitted on the driver is bounded: counts
of the top candidate terms in the toxic examples, and a few features per example.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, count, desc, expr, xxhash64

from playledger.llm.arrays import offsets_to_group_ids, run_offsets
from playledger.llm.frames import Columns, map_blocks, stored
from playledger.llm.lexicon import SUFFIX_WILDCARD, NO_TERM
from playledger.llm.texts import dictionary_encode
from playledger.llm.toxicity import (
    EVIDENCE_SCHEMA,
    EvidenceExtractor,
    WordForms,
    ToxicityModel,
    build_features,
    sigmoid,
    valid_utf8_text,
)

_STEM_LENGTHS = range(3, 8)
_MAX_TERM_LENGTH = 40
_MIN_STRENGTH = 0.1
_PRIOR_REGULARIZATION = 0.1


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    prior: ToxicityModel = ToxicityModel(),
    max_examples: int = 30_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Extend and refit `prior` on the documents whose `toxic` value in `labels` is 1 or 0.

    Samples at most `max_examples` labelled documents by id hash and deduplicates them by text.
    Considers at most `max_terms` terms and as many allowlist words. Null ids, labels and texts
    are ignored, and conflicting labels resolve to toxic. Returns `prior` unchanged unless both
    classes are present.
    """
    examples = _sample_examples(docs, labels, max_examples)
    if examples.select("toxic").distinct().count() < 2:
        return prior
    model = replace(prior, lexicon=_learn_terms(examples, max_terms) | prior.lexicon)
    model = replace(
        model,
        harmless=prior.harmless + _find_false_fuzzy_matches(examples, model, max_terms),
    )
    return replace(model, weights=_learn_weights(examples, model))


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    valid_labels = labels.filter("toxic IN (0, 1)").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("toxic") == 1).alias("toxic")
    )
    sampled_labels = stored(
        doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    )
    texts = docs.select("doc_id", valid_utf8_text().alias("text")).filter(
        "text IS NOT NULL"
    )
    labelled = texts.join(broadcast(sampled_labels), "doc_id")
    return stored(labelled.groupBy("text").agg(bool_or("toxic").alias("toxic")))


def _learn_terms(examples: DataFrame, limit: int) -> dict[str, float]:
    """Return the words and stems that predict toxicity, with their estimated strengths."""
    block_counts = map_blocks(
        examples, _count_terms, "term string, toxic long, uses long"
    )
    totals = block_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("uses").alias("uses")
    )
    mostly_toxic = totals.filter("toxic >= 2 AND 2 * toxic > uses")
    top_terms = mostly_toxic.orderBy(
        desc(expr("toxic * pow(toxic / uses, 4)")), "term"
    ).limit(limit)
    candidates = _prune_redundant_stems(top_terms.toArrow())
    terms = candidates["term"].combine_chunks()

    toxic_examples = examples.filter("toxic").select(
        "text", xxhash64("text").alias("example")
    )
    hits = map_blocks(
        toxic_examples, partial(_find_term_hits, terms), "example long, term int"
    ).toArrow()
    hits = hits.sort_by([("example", "ascending"), ("term", "ascending")])
    example_ids = dictionary_encode(hits["example"].combine_chunks())[0]
    strengths = _fit_noisy_or(
        example_ids, hits["term"].to_numpy(), candidates["uses"].to_numpy()
    )
    term_strengths = zip(terms.to_pylist(), strengths.tolist())
    return {
        term: strength for term, strength in term_strengths if strength >= _MIN_STRENGTH
    }


def _prune_redundant_stems(candidates: pa.Table) -> pa.Table:
    """Drop each stem that has the same toxic count as a longer term starting with that stem."""
    toxic_counts = list(
        zip(candidates["term"].to_pylist(), candidates["toxic"].to_pylist())
    )
    redundant = {
        (term[:length] + SUFFIX_WILDCARD, toxic_count)
        for term, toxic_count in toxic_counts
        for length in range(len(term.removesuffix(SUFFIX_WILDCARD)))
    }
    return candidates.filter(
        pa.array([entry not in redundant for entry in toxic_counts], pa.bool_())
    )


def _fit_noisy_or(
    example_ids: np.ndarray, term_ids: np.ndarray, term_counts: np.ndarray
) -> np.ndarray:
    """Estimate, for each term, the probability that one occurrence makes a text toxic.

    Credit for each toxic example is shared among its terms, and each term's total is discounted by
    half an occurrence. This zeroes out words that only co-occur with insults, such as the other
    words in a frequently copied toxic text.
    """
    strengths = np.bincount(term_ids, minlength=len(term_counts)) / (term_counts + 10)
    for _ in range(200):
        toxic_probs = -np.expm1(
            np.bincount(example_ids, np.log1p(-strengths[term_ids])) - 0.01
        )
        expected_counts = np.bincount(
            term_ids, strengths[term_ids] / toxic_probs[example_ids], len(term_counts)
        )
        strengths = np.maximum(expected_counts - 0.5, 0) / term_counts
    return strengths


def _distinct_occurrences(
    block: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """Return the distinct (document, word) pairs and each word's candidate terms (itself and its stems)."""
    words = WordForms(block["text"])
    normalized_ids, vocabulary = dictionary_encode(words.plain)
    pairs = np.sort(
        offsets_to_group_ids(words.offsets) << 32 | normalized_ids[words.ids]
    )
    pairs = pairs[run_offsets(pairs)[:-1]]
    lengths = pc.utf8_length(vocabulary).to_numpy()
    forms = [
        pc.if_else((lengths > 0) & (lengths <= _MAX_TERM_LENGTH), vocabulary, None)
    ]
    for length in _STEM_LENGTHS:
        stems = pc.utf8_replace_slice(
            vocabulary, length, lengths.max(initial=length), SUFFIX_WILDCARD
        )
        forms.append(pc.if_else(lengths > length, stems, None))
    return pairs >> 32, pairs & 0xFFFFFFFF, forms


def _count_terms(block: pa.RecordBatch) -> Columns:
    doc_idx, word_ids, forms = _distinct_occurrences(block)
    is_toxic = block["toxic"].to_numpy(zero_copy_only=False)[doc_idx]
    word_counts = {
        "term": pa.concat_arrays(forms),
        "toxic": np.tile(
            np.bincount(word_ids[is_toxic], minlength=len(forms[0])), len(forms)
        ),
        "uses": np.tile(np.bincount(word_ids), len(forms)),
    }
    by_term = pa.table(word_counts).drop_null().group_by("term", use_threads=False)
    sums = by_term.aggregate([("toxic", "sum"), ("uses", "sum")])
    return {
        name: column.combine_chunks() for name, column in zip(word_counts, sums.columns)
    }


def _find_term_hits(terms: pa.Array, block: pa.RecordBatch) -> Columns:
    doc_idx, word_ids, forms = _distinct_occurrences(block)
    term_ids = np.array(
        [pc.index_in(form, terms).fill_null(NO_TERM).to_numpy() for form in forms]
    )
    form, occurrence_idx = np.nonzero((term_ids != NO_TERM)[:, word_ids])
    return {
        "example": block["example"].take(doc_idx[occurrence_idx]),
        "term": term_ids[form, word_ids[occurrence_idx]],
    }


def _find_false_fuzzy_matches(
    examples: DataFrame, model: ToxicityModel, limit: int
) -> tuple[str, ...]:
    """Find words that fuzzy-match a term but occur at least as often in clean texts as in toxic ones."""
    extractor = EvidenceExtractor(model)

    def find_fuzzy_matches(block: pa.RecordBatch) -> Columns:
        words = WordForms(block["text"])
        term_ids, edits = extractor.match(words)
        is_fuzzy_match = ((term_ids != NO_TERM) & (edits > 0))[words.ids]
        is_toxic = block["toxic"].take(
            offsets_to_group_ids(words.offsets)[is_fuzzy_match]
        )
        return {"word": words.plain.take(words.ids[is_fuzzy_match]), "toxic": is_toxic}

    by_word = map_blocks(
        examples, find_fuzzy_matches, "word string, toxic boolean"
    ).groupBy("word")
    totals = by_word.agg(expr("count_if(NOT toxic) AS clean"), count("*").alias("uses"))
    false_positives = totals.filter("clean >= 2 AND 2 * clean >= uses").orderBy(
        desc("clean"), "word"
    )
    return tuple(row.word for row in false_positives.limit(limit).collect())


def _learn_weights(examples: DataFrame, model: ToxicityModel) -> tuple[float, ...]:
    """Fit the logistic model with damped Newton steps, L2-regularized toward its current weights."""
    extractor = EvidenceExtractor(model)
    schema = f"{EVIDENCE_SCHEMA}, toxic boolean"
    evidence_df = map_blocks(
        examples, lambda block: extractor(block) | {"toxic": block["toxic"]}, schema
    )
    evidence_table = evidence_df.toArrow().sort_by(
        [(name, "ascending") for name in evidence_df.columns]
    )
    evidence = {
        name: evidence_table[name].to_numpy() for name in evidence_table.column_names
    }
    features = build_features(evidence)
    weights = np.array(model.weights)
    for _ in range(100):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - evidence["toxic"]) + _PRIOR_REGULARIZATION * (
            weights - model.weights
        )
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + _PRIOR_REGULARIZATION * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).max())
    return tuple(weights.tolist())
