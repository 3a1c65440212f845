"""Corpus and tokenizer fixtures shared by the corpus operator tests."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tablelens.llm.queries import BYTE_TOKENIZER, PIECE_MODEL
from tablelens.llm.tokenizer_files import tokenizer_path
from tablelens.sources.tables import table_path
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import make_df


def _write_corpus(spark, folder, rows, labels) -> str:
    documents(spark, rows).write.parquet(table_path(folder, "documents"))
    make_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        table_path(folder, "labels")
    )
    return str(folder)


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    labels = [(70, 1), (70, 1), (1, 0), (2, None), (None, 0), (999, 0)]
    return _write_corpus(
        spark, tmp_path_factory.mktemp("odd corpus"), make_edge_case_rows(), labels
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return _write_corpus(spark, tmp_path_factory.mktemp("empty corpus"), [], [])


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus(request) -> str:
    """Parametrize a test over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def rows(corpus) -> list[tuple]:
    """Return the ``(doc_id, text)`` rows of ``corpus``."""
    table = pq.read_table(table_path(corpus, "documents"), columns=["doc_id", "text"])
    return list(zip(*table.to_pydict().values()))


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def piece_model() -> str:
    return tokenizer_path(PIECE_MODEL)
