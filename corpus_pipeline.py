"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SCRATCH corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns, including any extra ones, and keep ``n_chars`` in sync
with the text. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tablelens.functions.names import unique_column_name
from tablelens.llm.batches import limit_arrow_batches
from tablelens.llm.language_id import filter_by_language_score, train_language_model
from tablelens.llm.line_dedup import dedup_lines
from tablelens.llm.near_dedup import drop_near_duplicates
from tablelens.llm.packing import pack_documents
from tablelens.llm.queries import (
    BYTE_TOKENIZER,
    END_ID,
    SEQUENCE_TOKENS,
    load_documents,
)
from tablelens.llm.secret_scan import train_default_scanner, load_vocabulary_words
from tablelens.llm.tokenizer_files import tokenizer_path
from tablelens.plans.staging import discarding_staged, scratch_path
from tablelens.session import build_session
from tablelens.sources.versions import VersionedFolder, fingerprint_files


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on ``lang`` and keep documents whose top language scores above 0.5.

    Drops null texts, texts without letters and texts in a writing system absent from the labelled
    data. A null ``lang`` alone does not cause a row to be dropped.
    """
    limit_arrow_batches(spark)
    return filter_by_language_score(docs, train_language_model(docs))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by at least five documents. No rows are dropped."""
    limit_arrow_batches(spark)
    dedup_col = unique_column_name("deduped", docs)
    return _replace_text(
        dedup_lines(docs, output=dedup_col), col(dedup_col)["text"]
    ).drop(dedup_col)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each near-duplicate cluster (threshold 0.8).

    Texts without words are not clustered and are always kept. Rows with null or duplicate ids are
    compared by their own text like any other row, and exact duplicate rows are reduced to one.
    """
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, using ``source`` as each document's path. No rows are dropped."""
    limit_arrow_batches(spark)
    scanner = train_default_scanner(
        spark, load_vocabulary_words(tokenizer_path(BYTE_TOKENIZER))
    )
    return _replace_text(docs, scanner.redact("text", "source"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every document and return each chunk with its token ids and sequence position."""
    limit_arrow_batches(spark)
    return pack_documents(docs, tokenizer_path(BYTE_TOKENIZER), SEQUENCE_TOKENS, END_ID)


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Each result is written as Parquet and read back for the next stage. It is stored as the ``rows``
    table of a versioned folder named after the stage, under ``output`` or, by default, a
    session-scoped scratch folder. A stage is skipped if it already has a result for the same input
    files, so an interrupted run resumes where it stopped. Use a new folder after changing a stage's
    code.
    """
    output_dir = output or scratch_path(spark, "corpus")
    docs = load_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_folder = VersionedFolder(spark, f"{output_dir}/{name}")
        fingerprint = fingerprint_files(docs)
        if not ((latest := stage_folder.latest()) and latest.is_made_from(fingerprint)):
            with discarding_staged(), stage_folder.new_version(
                inputs=fingerprint
            ) as version:
                version.write(rows=stage(spark, docs, sf_dir))
        docs = stage_folder.read("rows")
    return docs


def _replace_text(docs: DataFrame, text: Column) -> DataFrame:
    return docs.withColumn("text", text).withColumn(
        "n_chars", length("text").cast("long")
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data, arguments.output)
