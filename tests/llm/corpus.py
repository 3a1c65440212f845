"""Small test corpora. All texts, including the corrupted ones, are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = """node group count weight length piece offset rank line_hash keeper n_docs deduped
    deduped_hashes counts kept place scan score payload digest s best pieces _salt""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t \r\n\x0b\x0c",
    "a",
    "1234 5678 !!!",
    "  two  spaces  and  wide　\nones \x85 \x1f end ",
    "it's  they'll\n\n 'tis <|endoftext|> and<|endoftext|> <s> </s> <unk>",
    "ÉCOLE İstanbul straße ﬁne ① é ▁marked▁ ▁ text",
    "日本語のテキスト 😀👩‍👩‍👧 � \x00 \U000e0001 한국어",
    "x" * 3_000,
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str | None) -> str:
    return hashlib.sha256((text or "").encode()).hexdigest()


def run_duckdb_query(
    query: str, rows: list[tuple[int | None, str | None]]
) -> list[tuple]:
    """Run ``query`` in DuckDB against a ``documents`` table of ``(doc_id, text)`` rows."""
    table = pa.table(
        pa.array(rows, pa.struct({"doc_id": pa.int64(), "text": pa.string()}))
    )
    with duckdb.connect() as connection:
        return connection.register("documents", table).sql(query).fetchall()


def generate_text(
    seed: int, n_words: int, syllables: str = "th he in er an re on ed ly ing"
) -> str:
    """Generate random words of one to four syllables, averaging fifteen words per line."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(word + rng.choice([" "] * 14 + [".\n"]) for word in words).strip()


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a ``documents`` table from ``(doc_id, text)`` rows, adding ``CONFLICTING_COLUMNS``."""
    schema = ", ".join(
        [DOCUMENTS_SCHEMA, *(f"`{name}` string" for name in CONFLICTING_COLUMNS)]
    )
    full_rows = [
        (doc_id, text, "en", None, None, *CONFLICTING_COLUMNS) for doc_id, text in rows
    ]
    return make_df(spark, schema, full_rows).coalesce(3)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return ``EDGE_CASE_TEXTS`` rows, a very long text, duplicate texts/rows/ids and a null id."""
    duplicate_text = generate_text(1, 60)
    extra_rows = [
        (-5, generate_text(2, 30_000)),
        (2**62, duplicate_text),
        (70, duplicate_text),
        (70, duplicate_text),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *extra_rows,
        (71, "one text"),
        (71, "two texts"),
        (None, generate_text(3, 30)),
    ]
