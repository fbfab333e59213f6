"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory of corpus
tables. Its output is checkpointed to Parquet and read back, so losing an executor recomputes at
most one stage, and an interrupted run resumes after its last completed stage. Every stage accepts
empty tables, and texts are never truncated on read.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from playledger.llm.frames import freeing_shuffles, unique_column_name
from playledger.llm.near_copies import drop_near_copies
from playledger.llm.packing import pack
from playledger.llm.quality import keep_quality
from playledger.llm.queries import (
    SEQUENCE_LENGTH,
    tokenize_documents,
    read_table,
    train_toxicity_model,
)
from playledger.llm.repeated_words import remove_repeated_words
from playledger.llm.toxicity import drop_toxic
from playledger.session import build_session, interim_scope, new_temp_path
from playledger.sources.files import Folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and incompressible texts, including null and empty ones.

    Rows are filtered on text only, regardless of id. All columns are preserved.
    """
    return keep_quality(docs)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop texts that score 0.5 or higher.

    Null and empty texts are kept. Rows are filtered on text only, and all columns are preserved.
    """
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, with all its columns.

    Null and empty texts are kept. Rows with a null id are dropped, and duplicate ids resolve to the
    row whose text sorts last.
    """
    return drop_near_copies(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a lower id, and recompute `n_chars`.

    Other columns are unchanged, as are null and empty texts; a text may become empty. Rows with a
    null id are dropped, and duplicate ids resolve to the row whose text sorts last.
    """
    metadata_col = unique_column_name(docs, "row")
    nested_df = docs.selectExpr(
        "doc_id", "text", f"struct(* EXCEPT (text)) AS {metadata_col}"
    )
    deduped_df = remove_repeated_words(nested_df)
    updated_cols = {"text": col("text"), "n_chars": length("text").cast("long")}
    return deduped_df.select(
        [
            updated_cols.get(name, deduped_df[metadata_col][name]).alias(name)
            for name in docs.columns
        ]
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and its position in a packed sequence.

    A null or empty text yields only the end token. Rows with a null id are dropped, and duplicate
    ids resolve to the row whose text sorts last. Only `doc_id` and `text` are read.
    """
    return pack(tokenize_documents(docs), SEQUENCE_LENGTH)


STAGES = [
    ("quality", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    return run_pipeline(spark, sf_dir, new_temp_path(spark, "corpus"))


def run_pipeline(spark: SparkSession, sf_dir: str, out: str) -> DataFrame:
    """Run the stages not yet checkpointed in `out`, and return the final stage's output.

    A stage is complete once its manifest, `<out>/<stage>.json`, records its table and row count.
    Each attempt writes to a new table, so nothing is ever overwritten.

    Raises:
        ValueError: `out` contains checkpoints from a different source directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_folder = Folder(spark, out)
    for name, stage in STAGES:
        manifest = output_folder.read_json(f"{name}.json")
        if manifest is None:
            table = f"{name}-{uuid.uuid4().hex}"
            with interim_scope(), freeing_shuffles(spark):
                stage(spark, docs, sf_dir).write.parquet(f"{out}/{table}")
            row_count = spark.read.parquet(f"{out}/{table}").count()
            manifest = {"source": sf_dir, "table": table, "rows": row_count}
            output_folder.add_json(f"{name}.json", manifest)
        if manifest["source"] != sf_dir:
            raise ValueError(
                f"{out} holds a run on {manifest['source']}, not on {sf_dir}"
            )
        docs = spark.read.parquet(f"{out}/{manifest['table']}")
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "--tables", required=True, help="folder of the documents and their labels"
    )
    parser.add_argument(
        "--out", required=True, help="folder for the result of each stage"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    run_pipeline(spark, args.tables, args.out)
    for name, _ in STAGES:
        manifest = Folder(spark, args.out).read_json(f"{name}.json")
        print(name, manifest["rows"], f"{args.out}/{manifest['table']}", sep="\t")


if __name__ == "__main__":
    main()
