"""Test fuzzy lexicon matching, context handling and training. The toxic text is synthetic."""

import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from playledger.llm.lexicon import NO_TERM, LexiconAutomaton, allowed_edits
from playledger.llm.queries import read_table, toxicity_scores
from playledger.llm.toxicity import ToxicityModel, with_toxicity
from playledger.llm.toxicity_training import fit_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_doc_id,
    create_documents_df,
    replace_random_words,
    generate_text,
)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for a in left:
        prev_row, row = row, [row[0] + 1]
        for j, b in enumerate(right):
            row.append(min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (a != b)))
    return row[-1]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("abé", min_size=3, max_size=10), max_size=8, unique=True),
    st.lists(st.text("abéz", max_size=11), max_size=30),
)
def test_automaton_finds_closest_term(terms, words):
    words += [
        variant
        for term in terms
        for variant in (term[1:], f"z{term[:-1]}", term + "zz")
    ]
    matches = LexiconAutomaton(terms).match(pa.array(words, pa.string()))
    for word, term_id, edits in zip(words, *matches, strict=True):
        distances = [
            (edit_distance(word, term), index) for index, term in enumerate(terms)
        ]
        candidates = [
            pair for pair in distances if pair[0] <= allowed_edits(terms[pair[1]])
        ]
        assert (edits, term_id) == min(candidates, default=(0, NO_TERM))


def test_stem_matches_only_longer_words():
    term_ids, _ = LexiconAutomaton(["grub~"]).match(
        pa.array(["grub", "grubs", "grubbier", "agrubs"])
    )
    assert term_ids.tolist() == [NO_TERM, 0, 0, NO_TERM]


def test_flags_misspellings_but_not_quotations(spark):
    toxic_texts = [
        "You are a stupid idiot.",
        "what a st*pid ID1OT, such a m0ron!!",
        '"Nice day", you pathetic loser, "really"',
        f"{generate_text(0, 600_000)} you worthless pathetic moron",
    ]
    benign_texts = [
        'The witness said he was called a "stupid idiot" at work.',
        "The word “moron” once was a medical term.",
        "A scummy pond and a lost idiom.",
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_sorted_by_doc_id(
        with_toxicity(create_documents_df(spark, toxic_texts + benign_texts))
    )
    assert [row.predicted for row in rows] == [1] * len(toxic_texts) + [0] * len(
        benign_texts
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (rows[1].n_misspelled, rows[2].n_quoted, rows[4].n_quoted) == (3, 0, 2)


def test_learns_terms_without_overfitting_to_near_duplicates(spark):
    rng = random.Random(0)

    def generate_insult():
        return f"zorp{rng.choice('aeiou')}{rng.choice('klmnpr')} blatherskite"

    toxic_texts = [
        f"{generate_text(n, 40)} {generate_insult()} {generate_text(n + 900, 40)} {generate_insult()}"
        for n in range(30)
    ]
    toxic_texts += [
        replace_random_words(toxic_texts[0] + " quillon", 2, seed) for seed in range(30)
    ]
    benign_texts = [
        f"{generate_text(n, 80)} {'looser' * (n % 9 == 0)}" for n in range(100, 400)
    ] + ["quillon"]
    docs = create_documents_df(spark, toxic_texts + benign_texts)
    model = fit_toxicity(docs, docs.selectExpr("doc_id", "int(doc_id < 60) AS toxic"))
    unseen_texts = [
        f"{generate_text(500, 50)} zorpuz blatherskit zorpex blatherskite",
        f"{generate_text(0, 40)} quillon",
    ]
    rows = collect_sorted_by_doc_id(
        with_toxicity(
            create_documents_df(spark, [*unseen_texts, "a looser knot, a looser fit"]),
            model,
        )
    )
    assert [row.predicted for row in rows] == [1, 0, 0]
    assert "looser" in model.harmless
    assert "zorp~" in model.lexicon
    assert not {"zor~", "bla~", "quillon"} & model.lexicon.keys()


def test_fit_returns_default_model_when_a_class_is_missing(spark):
    docs = create_documents_df(spark, ["fine", "also fine"])
    labels_df = spark.createDataFrame(
        [(0, 0), (1, None), (None, 1)], "doc_id long, toxic int"
    )
    assert fit_toxicity(docs, labels_df) == ToxicityModel()


def test_predicts_held_out_labels_without_leakage(spark, sample_tables, tmp_path):
    labels_df = read_table(spark, sample_tables, "labels")
    scores_df = toxicity_scores(spark, sample_tables)
    held_out = scores_df.filter("held_out").join(labels_df, "doc_id").collect()
    n_errors = sum(row.predicted != row.toxic for row in held_out)
    assert n_errors < 0.5 * sum(row.toxic for row in held_out)

    flipped_label = expr("IF(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_tables}/documents.parquet")
    assert collect_sorted_by_doc_id(
        toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted_by_doc_id(scores_df)
