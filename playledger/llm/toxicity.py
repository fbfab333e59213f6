"""Score toxicity from lexicon hits and their context.

Each distinct word in a block is matched against the lexicon automaton once. A hit is weighted by
its term's strength, with a penalty per edit. Its context window distinguishes use from mention:
quotation marks and reported speech lower the weight, and second-person words raise it. A logistic
model converts each text's totals into a score. Scoring takes a single scan with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from playledger.llm.arrays import group_counts, group_sums, group_ids_at
from playledger.llm.frames import Columns, block_udf_column, with_fields
from playledger.llm.lexicon import NO_TERM, LexiconAutomaton
from playledger.llm.texts import WHITESPACE, Words, dictionary_encode

# Common English insults, used as the default lexicon before training.
INSULTS = """asshole bastard bitch cretin disgusting dumbass idiot imbecile jackass loser moron
    pathetic scum scumbag stupid worthless""".split()
# Context words indicating that a term is aimed at the reader or is reported speech.
SECOND_PERSON_WORDS = "you your you're you’re yourself yourselves".split()
REPORTED_SPEECH_WORDS = (
    "called calling calls insult quote quoted said says slur term word wrote".split()
)

OPENING_QUOTES = "\"'«‘“„"
CLOSING_QUOTES = "\"'»’“”"
# Symbols that can replace letters (! $ * @) are not separators; they are only trimmed from word ends.
_SEPARATORS = WHITESPACE + b"#%&()+,-./:;<=>?[\\]^_`{|}~"
_TRIM_CHARS = "!$*@¡¿…" + OPENING_QUOTES + CLOSING_QUOTES

_PER_EDIT = 0.7
_IF_QUOTED = 0.15
_IF_REPORTED = 0.5
_IF_ADDRESSED = 1.5
# Added to the density denominator so that a single weak hit does not flag a short text as toxic.
_PADDING_WORDS = 50
EVIDENCE_SCHEMA = """n_words long, n_hits long, n_misspelled long, n_quoted long,
    abuse double, peak_abuse double, quotation double"""


@dataclass(frozen=True)
class ToxicityModel:
    """Term strengths from 0 to 1, an allowlist of similar harmless words, and feature weights."""

    lexicon: dict[str, float] = field(
        default_factory=lambda: dict.fromkeys(INSULTS, 0.9)
    )
    harmless: tuple[str, ...] = ()
    weights: tuple[float, ...] = (-4.5, 3.0, 2.0, 1.5)
    context_words: int = 6


def with_toxicity(docs: DataFrame, model: ToxicityModel = ToxicityModel()) -> DataFrame:
    """Add `score` (0 to 1), `predicted` (1 if the score is at least 0.5) and the evidence columns.

    Only `text` is read, and it is never truncated. Null and empty texts score the same as texts
    with no hits. Every row is preserved, including duplicates and rows with a null id. Existing
    columns pass through unless an added column of the same name overwrites them.
    """
    return with_fields(docs, _toxicity_column(model))


def drop_toxic(docs: DataFrame, model: ToxicityModel = ToxicityModel()) -> DataFrame:
    """Return the rows that `with_toxicity` predicts to be clean, with all columns unchanged."""
    return docs.filter(_toxicity_column(model)["predicted"] == 0)


def valid_utf8_text() -> Column:
    """Return the `text` column with invalid UTF-8 bytes replaced."""
    return make_valid_utf8(col("text").cast("string"))


def build_features(evidence: Columns) -> np.ndarray:
    """Build the logistic model's feature matrix, with one row per text."""
    abuse_density = 100 * evidence["abuse"] / (evidence["n_words"] + _PADDING_WORDS)
    raw_features = [evidence["abuse"], evidence["peak_abuse"], abuse_density]
    return np.column_stack([np.ones(len(abuse_density)), *map(np.log1p, raw_features)])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _toxicity_column(model: ToxicityModel) -> Column:
    extractor = EvidenceExtractor(model)

    def score_block(block: pa.RecordBatch) -> Columns:
        evidence = extractor(block)
        score = sigmoid((build_features(evidence) * model.weights).sum(axis=1))
        return evidence | {"score": score, "predicted": (score >= 0.5).astype(np.int32)}

    return block_udf_column(
        score_block,
        f"score double, predicted int, {EVIDENCE_SCHEMA}",
        text=valid_utf8_text(),
    )


class WordForms:
    """A block's words as dictionary `ids` into raw (`written`) and trimmed, lowercase (`plain`) forms."""

    def __init__(self, texts: pa.Array) -> None:
        words = Words.of(texts, _SEPARATORS)
        self.offsets = words.offsets
        self.ids, self.written = dictionary_encode(words.values)
        self.plain = pc.utf8_lower(pc.utf8_trim(self.written, _TRIM_CHARS))

    def among(self, words: list[str] | tuple[str, ...]) -> np.ndarray:
        """Return a boolean mask of the distinct forms whose normalized text is in `words`."""
        return pc.is_in(self.plain, pa.array(words, pa.string())).to_numpy(
            zero_copy_only=False
        )


class EvidenceExtractor:
    """Aggregates the lexicon hits for each text in a block."""

    def __init__(self, model: ToxicityModel) -> None:
        self._model = model
        self._terms = sorted(
            model.lexicon, key=lambda term: (-model.lexicon[term], term)
        )
        self._strengths = np.array([model.lexicon[term] for term in self._terms])
        self._automaton: LexiconAutomaton | None = None

    def match(self, words: WordForms) -> tuple[np.ndarray, np.ndarray]:
        """Return the term id and edit count of each distinct form. The automaton is built per task."""
        self._automaton = self._automaton or LexiconAutomaton(self._terms)
        term_ids, edits = self._automaton.match(words.plain)
        return np.where(words.among(self._model.harmless), NO_TERM, term_ids), edits

    def __call__(self, block: pa.RecordBatch) -> Columns:
        words = WordForms(block["text"])
        term_ids, edits = self.match(words)
        hit_idx = np.flatnonzero((term_ids != NO_TERM)[words.ids])
        term_ids = term_ids[words.ids[hit_idx]]
        edits = edits[words.ids[hit_idx]]
        doc_idx = group_ids_at(words.offsets, hit_idx)
        hit_offsets = np.searchsorted(hit_idx, words.offsets)

        radius = self._model.context_words
        window_idx = hit_idx[:, None] + np.arange(-radius, radius + 1)
        in_bounds = (window_idx >= words.offsets[doc_idx, None]) & (
            window_idx < words.offsets[doc_idx + 1, None]
        )
        window_idx = np.where(in_bounds, window_idx, hit_idx[:, None])
        context_ids = words.ids[window_idx]
        is_quoted = _is_quoted(words.written.take(context_ids.ravel()), in_bounds)
        is_reported = (words.among(REPORTED_SPEECH_WORDS)[context_ids] & in_bounds).any(
            axis=1
        )
        is_addressed = (words.among(SECOND_PERSON_WORDS)[context_ids] & in_bounds).any(
            axis=1
        )

        weight = self._strengths[term_ids] * _PER_EDIT**edits
        context_factor = np.where(is_quoted, _IF_QUOTED, 1) * np.where(
            is_reported, _IF_REPORTED, 1
        )
        abuse = np.zeros(len(words.ids))
        abuse[hit_idx] = (
            weight
            * context_factor
            * np.where(is_addressed & ~is_quoted, _IF_ADDRESSED, 1)
        )
        peak_abuse = np.zeros(len(block))
        np.maximum.at(peak_abuse, doc_idx, (abuse[window_idx] * in_bounds).sum(axis=1))
        return {
            "n_words": np.diff(words.offsets),
            "n_hits": np.diff(hit_offsets),
            "n_misspelled": group_counts(edits > 0, hit_offsets),
            "n_quoted": group_counts(is_quoted, hit_offsets),
            "abuse": group_sums(abuse[hit_idx], hit_offsets),
            "peak_abuse": peak_abuse,
            "quotation": group_sums(weight * (1 - context_factor), hit_offsets),
        }


def _is_quoted(context: pa.StringArray, in_bounds: np.ndarray) -> np.ndarray:
    """Return whether each window's center word is in a quotation that opens and closes in the window."""

    def match_mask(pattern: str) -> np.ndarray:
        matches = pc.match_substring_regex(context, pattern).to_numpy(
            zero_copy_only=False
        )
        return matches.reshape(in_bounds.shape) & in_bounds

    opens_quote = match_mask(f"^[{OPENING_QUOTES}].")
    closes_quote = match_mask(f"[{CLOSING_QUOTES}]!*$")
    center = in_bounds.shape[1] // 2
    positions = np.arange(1, center + 2)
    last_opened = (opens_quote[:, : center + 1] * positions).max(axis=1)
    last_closed = (closes_quote[:, :center] * positions[:-1]).max(axis=1, initial=0)
    return (last_opened > last_closed) & closes_quote[:, center:].any(axis=1)
