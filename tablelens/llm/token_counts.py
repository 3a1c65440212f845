"""Counting tokens without ever shipping them.

An Arrow function encodes batches of about equal size in bytes and returns only lengths. Texts are
split where the tokenizer could not have merged anyway, so a long text spreads over several batches,
a repeated word is encoded once, and the counts still equal those of the whole texts.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column

from tablelens.llm.batches import BATCH_BYTES, get_byte_buffers, map_texts
from tablelens.llm.json_tokenizer import JsonTokenizer
from tablelens.llm.sentence_pieces import load_piece_model


def token_count(
    text: Column | str, tokenizer_path: str, batch_bytes: int = BATCH_BYTES
) -> Column:
    """The number of tokens of a whole text, however long; 0 if it is null or empty.

    ``tokenizer_path`` names a SentencePiece ``.model`` or a ``tokenizers`` JSON file. No special
    tokens are added, and their strings inside a text count as the file's library counts them.
    """
    has_pieces = tokenizer_path.endswith(".model")
    tokenizer = (
        load_piece_model(tokenizer_path)
        if has_pieces
        else JsonTokenizer(tokenizer_path)
    )

    def start() -> Callable[[pa.Array], pa.Array]:
        words = tokenizer.word_cache(batch_bytes)

        def count_batch(texts: pa.Array) -> pa.Array:
            data, offsets = get_byte_buffers(texts)
            if has_pieces:
                data, offsets, _, _ = tokenizer.normalize(data, offsets)
            return pa.array(words.count(data, offsets))

        return count_batch

    return map_texts(text, start, "bigint")
