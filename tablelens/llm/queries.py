"""Corpus reports over a folder that holds ``documents.parquet`` and ``labels.parquet``.

Each applies one operator to every document. Bulky outputs, such as texts and token ids, are given
as digests, so that runs can be compared; call the operator itself for the outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from tablelens.llm import sentence_pieces
from tablelens.llm.batches import limit_arrow_batches
from tablelens.llm.language_id import train_language_model
from tablelens.llm.license_notices import standard_templates
from tablelens.llm.license_scan import scan_licenses
from tablelens.llm.license_templates import Template
from tablelens.llm.line_dedup import dedup_lines
from tablelens.llm.near_dedup import find_near_duplicates
from tablelens.llm.packing import pack_documents
from tablelens.llm.quality_rules import evaluate_quality, learn_quality_rules
from tablelens.llm.secret_scan import train_default_scanner, load_vocabulary_words
from tablelens.llm.token_counts import token_count
from tablelens.llm.tokenizer_files import tokenizer_path
from tablelens.sources.tables import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 512
SEQUENCE_TOKENS = 1024
END_ID = 2

# Short phrases that identify a licence anywhere in a text, mapped to their labels.
LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table and limit the session's Arrow batch size for long texts."""
    limit_arrow_batches(spark)
    return spark.read.parquet(table_path(data_dir, "documents"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of dropped duplicate lines and its deduplicated text digest."""
    return dedup_lines(load_documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        "deduped.n_lines",
        "deduped.n_dropped",
        _sha256(col("deduped.text")).alias("kept_sha256"),
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster at a similarity threshold of 0.85."""
    return find_near_duplicates(load_documents(spark, data_dir), threshold=0.85)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's size in bytes and tokens, and whether it exceeds ``TOKEN_LIMIT``."""
    doc_sizes = load_documents(spark, data_dir).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        token_count("text", tokenizer_path(BYTE_TOKENIZER)).alias("n_tokens"),
    )
    return doc_sizes.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SentencePiece id and decoded text digests, and aligned byte count."""
    model_path = tokenizer_path(PIECE_MODEL)
    encoded = load_documents(spark, data_dir).select(
        "doc_id", sentence_pieces.encode("text", model_path).alias("pieces")
    )
    ids = col("pieces.ids")
    return encoded.select(
        "doc_id",
        size(ids).cast("long").alias("n_tokens"),
        _sha256(concat_ws(",", ids.cast("array<string>"))).alias("ids_sha256"),
        _sha256(sentence_pieces.decode(ids, model_path)).alias("decoded_sha256"),
        expr("bigint(coalesce(try_element_at(pieces.ends, -1), 0)) AS n_aligned_bytes"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's candidate count, secret spans and redacted text digest."""
    docs = load_documents(spark, data_dir)
    scanner = train_default_scanner(
        spark, load_vocabulary_words(tokenizer_path(BYTE_TOKENIZER))
    )
    secrets = F.filter("scan.candidates", lambda candidate: candidate["is_secret"])
    spans = transform(
        secrets, lambda secret: concat_ws("-", secret["start"], secret["end"])
    )
    return docs.select(
        "doc_id", "text", scanner.scan("text", "source").alias("scan")
    ).select(
        "doc_id",
        size("scan.candidates").cast("long").alias("n_candidates"),
        size(secrets).cast("long").alias("n_secrets"),
        _join_sorted_distinct(secrets["kind"]).alias("kinds"),
        concat_ws(",", spans).alias("spans"),
        _sha256(coalesce("scan.redacted", "text")).alias("redacted_sha256"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document chunk's position in packed sequences of ``SEQUENCE_TOKENS`` tokens."""
    docs = load_documents(spark, data_dir)
    tokenizer = tokenizer_path(BYTE_TOKENIZER)
    return pack_documents(docs, tokenizer, SEQUENCE_TOKENS, END_ID, with_ids=False)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a third ``held_out`` from training for evaluation."""
    docs = load_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    prediction = train_language_model(docs.filter(~held_out)).predict("text")
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("best")
    ).selectExpr(
        "doc_id",
        "held_out",
        "best.lang AS lang_pred",
        "best.score",
        "best.bits_per_byte",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics and quality result using rules learned from ``labels``."""
    docs = load_documents(spark, data_dir)
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return evaluate_quality(docs, learn_quality_rules(docs, labels))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licences: ``base`` matches of ``LICENSE_PHRASES``, and all matches."""
    phrases = [Template(label, phrase) for phrase, label in LICENSE_PHRASES.items()]
    scan = scan_licenses("text", [*phrases, *standard_templates()])
    notices = col("scan.notices")
    base_notices = F.filter(notices, lambda notice: notice["template"] < len(phrases))
    return (
        load_documents(spark, data_dir)
        .select("doc_id", scan.alias("scan"))
        .select(
            "doc_id",
            "scan.n_words",
            size(base_notices).cast("long").alias("n_base"),
            array_min(base_notices["start"]).alias("first_word"),
            array_max(base_notices["start"]).alias("last_word"),
            _join_sorted_distinct(base_notices["label"]).alias("base_labels"),
            _join_sorted_distinct(notices["label"]).alias("labels"),
            coalesce(array_max(notices["score"]), lit(0.0)).alias("score"),
        )
    )


def _sha256(text: Column) -> Column:
    return sha2(coalesce(text, lit("")), 256)


def _join_sorted_distinct(names: Column) -> Column:
    return concat_ws(",", sort_array(array_distinct(names)))
