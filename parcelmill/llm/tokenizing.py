"""Tokenization of documents into pieces that fit in a training sequence."""

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from parcelmill.llm.tables import select_id_and_text, deduplicate_by_id
from parcelmill.llm.words import (
    counts_to_bounds,
    split_bytes,
    iter_id_text_chunks,
    bounds_to_group_ids,
)

ID_DTYPE = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
# Pre-tokenization pattern that a byte-level tokenizer applies before BPE merges.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
# Whitespace runs much longer than this cause a stack overflow in tiktoken's regex engine.
_LONG_WHITESPACE_CHARS = 200_000
_LONG_WHITESPACE_PATTERN = re.compile(rf"(?<!\s)\s{{{_LONG_WHITESPACE_CHARS}}}")


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split into pieces of at most ``max_length``.

    Only documents over that length are split, and only their first piece may be shorter. ``piece``
    is the zero-based piece index, ``start`` is its token offset in the document, and ``ids`` holds
    its ``length`` token ids as little-endian uint32. ``tokenizer_file`` must be a byte-level BPE in
    the ``tokenizers`` package format. Special tokens that appear in a text are encoded as plain text.

    A null or empty text produces one piece containing only ``end_id``. Rows with a null id are
    dropped. If several rows share an id, the one with the maximum ``text`` value is kept. Other
    columns are ignored.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    _require_byte_level(json.loads(tokenizer_json))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(tokenizer_json)
        for doc_ids, texts in iter_id_text_chunks(batches):
            encoded = [encoder.encode(text) for text in texts.to_pylist()]
            lengths = np.array([len(ids) for ids in encoded])
            token_ids = np.insert(
                np.concatenate(encoded, dtype=ID_DTYPE), np.cumsum(lengths), end_id
            )
            yield _split_into_pieces(doc_ids, token_ids, lengths + 1, max_length)

    return select_id_and_text(deduplicate_by_id(docs)).mapInArrow(
        tokenize_batches, _PIECE_SCHEMA
    )


def _require_byte_level(config: dict) -> None:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    has_supported_options = pre_tokenizer.get(
        "use_regex", True
    ) and not pre_tokenizer.get("add_prefix_space")
    if (
        config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or not has_supported_options
    ):
        raise ValueError(
            "The tokenizer must be byte-level, without normalizer or prefix space"
        )
    model = config["model"]
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merge_ids != sorted(merge_ids):
        raise ValueError("The tokenizer's ids must follow the order of its merges")


class _Encoder:
    """An encoder that produces the same ids as the original tokenizer, using tiktoken for speed."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        # The file stores each byte as a character, with non-printable bytes remapped from U+0100 up.
        printable_bytes = [*range(33, 127), *range(161, 173), *range(174, 256)]
        codepoint_to_byte = dict(
            enumerate(sorted({*range(256)} - {*printable_bytes}), start=256)
        )
        vocabulary = json.loads(tokenizer_json)["model"]["vocab"]
        ranks = {
            token.translate(codepoint_to_byte).encode("latin-1"): rank
            for token, rank in vocabulary.items()
        }
        self._fast = tiktoken.Encoding(
            "byte_level",
            pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids for one text."""
        if len(text) < _LONG_WHITESPACE_CHARS or not _LONG_WHITESPACE_PATTERN.search(
            text
        ):
            return self._fast.encode_to_numpy(text, disallowed_special=())
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, ID_DTYPE)


def _split_into_pieces(
    doc_ids: np.ndarray, token_ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // max_length)
    bounds = counts_to_bounds(piece_counts)
    doc_idx = bounds_to_group_ids(bounds)
    piece_idx = np.arange(len(doc_idx)) - bounds[doc_idx]
    end = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * max_length
    start = np.maximum(end - max_length, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids[doc_idx],
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": split_bytes(
                token_ids, counts_to_bounds(end - start) * ID_DTYPE.itemsize
            ).cast(pa.binary()),
        }
    )
