"""SentencePiece encoding with source byte offsets for each piece, and decoding.

Text is normalised here using the model's own rules, to track its alignment with the source. The
library only segments the normalised words, and each piece's span is mapped back through that
alignment. This allows span labels on the raw text to be transferred to tokens.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tablelens.llm.batches import (
    BATCH_BYTES,
    get_byte_buffers,
    to_list_array,
    map_texts,
    lengths_to_offsets,
)
from tablelens.llm.piece_normalizer import SPACE_MARK, AlignedTexts, Normalizer
from tablelens.llm.tokenizer_files import read_tokenizer
from tablelens.llm.word_cache import ID_LIST_TYPE, WordCache

_DECODE_BATCH_SIZE = 256


def encode(text: Column | str, model_path: str) -> Column:
    """Encode text as a struct of SentencePiece token ``ids`` and their ``starts`` and ``ends``.

    Spans are contiguous, half-open UTF-8 byte ranges in the original text. If a character expands
    to several pieces, the last one gets its span and the others get empty spans, as does the
    model's dummy prefix space. No BOS or EOS ids are added. Null or empty text has no pieces, and
    long text is not truncated.
    """
    model = load_piece_model(model_path)

    def make_encoder() -> Callable[[pa.Array], pa.Array]:
        cache = model.word_cache()

        def encode_batch(texts: pa.Array) -> pa.Array:
            data, offsets = get_byte_buffers(texts)
            aligned = model.normalize(data, offsets)
            codes, token_offsets = cache.encode(aligned.data, aligned.offsets)
            ids, sizes = model.ids_and_sizes(codes)
            columns = ids, *_source_spans(aligned, offsets, sizes, token_offsets)
            return pa.StructArray.from_arrays(
                [to_list_array(token_offsets, column) for column in columns],
                ["ids", "starts", "ends"],
            )

        return encode_batch

    return map_texts(
        text, make_encoder, "ids array<int>, starts array<int>, ends array<int>"
    )


def decode(ids: Column | str, model_path: str) -> Column:
    """Decode an array of token ids to text. A null or empty array decodes to an empty string.

    Null elements are skipped, and an out-of-vocabulary id fails the job.
    """
    model_bytes = read_tokenizer(model_path)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model_bytes)
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_SIZE):
                rows = batch[start : start + _DECODE_BATCH_SIZE].fill_null([])
                id_lists = [row.values.drop_null().to_numpy().tolist() for row in rows]
                yield pa.array(processor.decode(id_lists, num_threads=1), pa.string())

    return arrow_udf(decode_batches, "string")(ids)


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model split into a normaliser and a ``segmenter`` for normalised words."""

    normalize: Normalizer
    segmenter: bytes
    piece_sizes: np.ndarray
    unknown: int
    separators: bytes

    def word_cache(self, batch_bytes: int = BATCH_BYTES) -> WordCache:
        """Create an encoder for normalised text. Unknown spans encode as negative byte lengths."""
        processor = SentencePieceProcessor(model_proto=self.segmenter)

        def encode_unknown_sizes(word: str, ids: list[int]) -> list[int]:
            return [
                (
                    -len(_piece_to_text(piece).encode())
                    if token_id == self.unknown
                    else token_id
                )
                for token_id, piece in zip(ids, processor.encode_as_pieces(word))
            ]

        def encode_words(words: pa.Array) -> pa.ListArray:
            texts = words.to_pylist()
            encoded = zip(texts, processor.encode(texts, num_threads=1))
            codes = [
                encode_unknown_sizes(word, ids) if self.unknown in ids else ids
                for word, ids in encoded
            ]
            return pa.array(codes, ID_LIST_TYPE)

        return WordCache(encode_words, self.separators, batch_bytes)

    def ids_and_sizes(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the token id and normalised byte length of each encoded piece."""
        ids = np.where(codes < 0, self.unknown, codes)
        return ids, np.where(codes < 0, -codes, self.piece_sizes[ids])


def load_piece_model(path: str) -> PieceModel:
    """Load a ``.model`` file. Raises ``ValueError`` for rare settings without alignment support."""
    model = ModelProto.FromString(read_tokenizer(path))
    spec = model.normalizer_spec
    piece_types = ModelProto.SentencePiece
    if model.trainer_spec.treat_whitespace_as_suffix or not spec.escape_whitespaces:
        raise ValueError(f"{path} does not mark spaces at the start of words")
    user_symbols = [p.piece for p in model.pieces if p.type == piece_types.USER_DEFINED]
    normalizer = Normalizer(
        spec.precompiled_charsmap,
        user_symbols,
        spec.remove_extra_whitespaces,
        spec.add_dummy_prefix,
    )
    piece_texts = [
        "?" if p.type == piece_types.BYTE else _piece_to_text(p.piece)
        for p in model.pieces
    ]
    # Non-BPE models accumulate scores across the text, so splitting could change tie-breaking.
    splits_at_spaces = (
        model.trainer_spec.model_type == TrainerSpec.BPE
        and " " in piece_texts
        and not any(map(re.compile("[^ ] ").search, piece_texts))
    )
    spec.precompiled_charsmap = b""
    spec.add_dummy_prefix = spec.remove_extra_whitespaces = False
    segmenter = ModelProto(
        pieces=model.pieces, trainer_spec=model.trainer_spec, normalizer_spec=spec
    )
    return PieceModel(
        normalizer,
        segmenter.SerializeToString(),
        np.array([len(piece_text.encode()) for piece_text in piece_texts], np.int32),
        [p.type for p in model.pieces].index(piece_types.UNKNOWN),
        b" " if splits_at_spaces else b"",
    )


def _piece_to_text(piece: str) -> str:
    return piece.replace(SPACE_MARK, " ")


def _source_spans(
    aligned: AlignedTexts,
    source_offsets: np.ndarray,
    sizes: np.ndarray,
    token_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's start and end in its source text. ``token_offsets`` delimits texts."""
    counts = np.diff(token_offsets)
    starts = aligned.origins[lengths_to_offsets(sizes)[:-1]]
    starts -= np.repeat(source_offsets[:-1].astype(np.int32), counts)
    ends = np.roll(starts, -1)
    ends[token_offsets[1:][counts > 0] - 1] = (aligned.ends - source_offsets[:-1])[
        counts > 0
    ]
    return starts, ends
