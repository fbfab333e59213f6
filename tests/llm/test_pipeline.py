"""Test the pipeline from raw documents to training sequences. The toxic text is synthetic."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from playledger import session
from tests.faults import PowerCut
from tests.llm.corpus import (
    collect_sorted_by_doc_id,
    replace_random_words,
    generate_text,
    words_of,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = generate_text(0, 60)
TEXTS = [
    f"{generate_text(1, 200)}\n{PASSAGE}",
    "too short",
    None,
    "spam " * 200,
    f"{generate_text(2, 80)} you stupid idiot, you pathetic m0ron",
    replace_random_words(f"{generate_text(1, 200)}\n{PASSAGE}", 2, 0),
    f"{PASSAGE}\n{generate_text(3, 200)}",
    generate_text(4, 20_000),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("corpus")
    rows = [(n, text, None, "web", text and len(text)) for n, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, SCHEMA).coalesce(2).write.parquet(
        f"{tables_dir}/documents.parquet"
    )
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        f"{tables_dir}/labels.parquet"
    )
    return str(tables_dir)


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    null_id_df = docs.filter("doc_id = 0").withColumn("doc_id", lit(None))
    docs = docs.union(docs.filter("doc_id = 6")).union(null_id_df)
    docs = docs.withColumns(
        dict.fromkeys(["kept", "score", "n_words", "row", "rank"], lit("own"))
    )
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs, tables)
        assert result_df.dtypes == docs.dtypes
        docs = spark.createDataFrame(result_df.toArrow())
        ids_by_stage[name] = [row.doc_id for row in docs.orderBy("doc_id").collect()]
    assert ids_by_stage == {
        "quality": [None, 0, 4, 5, 6, 6, 7],
        "toxicity": [None, 0, 5, 6, 6, 7],
        "near_dedup": [0, 6, 7],
        "substring_dedup": [0, 6, 7],
    }
    expected = zip((0, 6, 7), (TEXTS[0], generate_text(3, 200), TEXTS[7]))
    assert collect_sorted_by_doc_id(docs) == [
        (n, text, None, "web", len(text), *["own"] * 5) for n, text in expected
    ]


def test_run_packs_filtered_documents(spark, tables):
    chunks = corpus_pipeline.run(spark, tables).collect()
    assert {row.doc_id for row in chunks} == {0, 6, 7}
    assert sum(row.length for row in chunks) > len(words_of(TEXTS[7]))
    assert all(
        row.offset + row.length <= 4096 and len(row.ids) == 4 * row.length
        for row in chunks
    )


def test_run_resumes_after_crash_and_cleans_up_intermediate_tables(
    spark, tables, tmp_path, monkeypatch, capsys
):
    def simulate_crash(*_):
        raise PowerCut

    shared_dir = tmp_path / "shared"
    output_dir = str(tmp_path / "out")
    monkeypatch.setattr(session, "shared_folder", lambda _: str(shared_dir))
    argv = ["--tables", tables, "--out", output_dir]
    with monkeypatch.context() as patch, pytest.raises(PowerCut):
        patch.setattr(corpus_pipeline, "remove_repeated_words", simulate_crash)
        corpus_pipeline.main(argv)
    for completed_stage in ("keep_quality", "drop_toxic", "drop_near_copies"):
        monkeypatch.setattr(corpus_pipeline, completed_stage, simulate_crash)
    corpus_pipeline.main(argv)
    *filter_reports, packing_report = [
        line.split("\t") for line in capsys.readouterr().out.splitlines()
    ]
    assert [row_count for _, row_count, _ in filter_reports] == ["5", "4", "3", "3"]
    assert {row.doc_id for row in spark.read.parquet(packing_report[2]).collect()} == {
        0,
        6,
        7,
    }
    assert list(shared_dir.iterdir()) == []
    with pytest.raises(ValueError, match="holds a run on"):
        corpus_pipeline.run_pipeline(spark, f"{tables}/.", output_dir)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_returns_empty_result(spark, tables, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), tables).collect() == []
