"""Tokenize documents and split them into chunks that fit a training sequence."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from aerolake.llm.arrays import (
    to_binary_array,
    get_binary_buffers,
    lengths_to_offsets,
    concat_ranges,
)
from aerolake.llm.text import select_id_and_text, slice_batches

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

_TOKEN_ID_DTYPE = np.dtype("<u4")
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 32
_ENCODE_BATCH_SIZE = 4096

# tiktoken's rank-based merging takes quadratic time in the word length.
_MAX_TIKTOKEN_LENGTH = 1000

# The byte-level pre-tokenizer regex, and the bytes that map to themselves in its vocabulary.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = [byte for byte in range(ord("!"), 256) if chr(byte).isprintable()]


def tokenize_documents(
    documents: DataFrame, tokenizer_file: str, end_id: int, max_length: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split only documents that exceed ``max_length``.

    Returns one row per chunk with ``doc_id``, the chunk index ``piece``, its ``start`` offset in the
    document, its ``length`` and its token ``ids`` as little-endian uint32. Every chunk except a
    document's first has exactly ``max_length`` tokens.

    A null or empty text yields one chunk containing only ``end_id``. Duplicate rows are tokenized
    independently. ``tokenizer_file`` is read once and broadcast, so executors do not need a copy.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, which preserves the encoder and its cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = _CachingEncoder(broadcast.value["definition"])
        encoder = broadcast.value["encoder"]
        for batch in slice_batches(batches, 4 << 20):
            ids, bounds = encoder.encode(batch["text"])
            ids = np.insert(ids, bounds[1:], end_id)
            lengths = np.diff(bounds) + 1
            counts = -(-lengths // max_length)
            chunk_idx = concat_ranges(0, counts)
            ends = (
                np.repeat(lengths - (counts - 1) * max_length, counts)
                + chunk_idx * max_length
            )
            starts = np.maximum(ends - max_length, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].to_numpy().repeat(counts),
                    "piece": chunk_idx.astype(np.int32),
                    "start": starts,
                    "length": ends - starts,
                    "ids": to_binary_array(ids, ends - starts),
                }
            )

    return select_id_and_text(documents).mapInArrow(tokenize_batches, _CHUNK_SCHEMA)


def _splits_at_spaces(definition: dict) -> bool:
    """Return whether a space after a non-whitespace character always starts a new token."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens", [])
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not definition.get("normalizer")
        and not any(
            " " in token["content"] or token.get("rstrip") for token in added_tokens
        )
    )


def _build_tiktoken_encoding(definition: dict) -> tiktoken.Encoding | None:
    """Build an equivalent but faster tiktoken encoding.

    Returns None unless the tokenizer is plain BPE with ids in merge order.
    """
    model = definition["model"]
    vocab = definition["model"]["vocab"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if model.get("type") != "BPE" or any(
        model.get(option) for option in unsupported_options
    ):
        return None
    merge_ids = [vocab["".join(merge).replace(" ", "")] for merge in model["merges"]]
    unprintable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    char_to_byte |= {
        chr(code): byte for code, byte in enumerate(unprintable_bytes, 256)
    }
    add_prefix = definition["pre_tokenizer"].get("add_prefix_space")
    if (
        add_prefix
        or merge_ids != sorted(set(merge_ids))
        or not char_to_byte.keys() <= vocab.keys()
    ):
        return None
    bpe_ids = {*merge_ids, *map(vocab.get, char_to_byte)}
    ranks = {
        bytes(map(char_to_byte.get, token)): n
        for token, n in vocab.items()
        if n in bpe_ids
    }
    return tiktoken.Encoding(
        "", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


class _CachingEncoder:
    """Tokenizer wrapper that produces the same ids much faster by caching them per word."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._known = {}
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._by_word = _splits_at_spaces(config)
        self._by_rank = _build_tiktoken_encoding(config) if self._by_word else None
        # The two libraries may use different Unicode versions, so avoid tiktoken beyond Cyrillic.
        added_patterns = [
            re.escape(token["content"]) for token in config.get("added_tokens", [])
        ]
        self._needs_tokenizer = re.compile(
            "|".join([r"[^\x00-\u04ff]", *added_patterns])
        ).search

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets delimiting each text."""
        data, bounds = get_binary_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            # Visible ASCII and two-byte characters from U+00C0 onward are never whitespace.
            is_visible = data - ord("!") <= ord("~") - ord("!")
            is_visible[1:] |= data[:-1] - 0xC3 <= 0xDF - 0xC3
            is_boundary[1:-1] = is_visible[:-1] & (data[1:] == ord(" "))
        is_boundary[bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, np.diff(boundaries)).dictionary_encode()
        encoded = pa.array(
            self._encode_distinct(words.dictionary.to_pylist()), pa.large_binary()
        )
        ids, offsets = get_binary_buffers(encoded.take(words.indices))
        return (
            ids.view(_TOKEN_ID_DTYPE),
            offsets[boundaries.searchsorted(bounds)] // _TOKEN_ID_DTYPE.itemsize,
        )

    def _encode_distinct(self, words: list[bytes]) -> list[bytes]:
        cache = self._known
        if len(cache) > _MAX_CACHED_WORDS:
            cache.clear()
        encoded = list(map(cache.get, words))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        for indices in batched(cache_misses, _ENCODE_BATCH_SIZE):
            texts = [words[index].decode(errors="replace") for index in indices]
            id_lists = list(map(self._encode_word, texts))
            id_bytes = np.fromiter(
                chain.from_iterable(id_lists), _TOKEN_ID_DTYPE
            ).tobytes()
            offsets = (
                lengths_to_offsets(np.fromiter(map(len, id_lists), np.int64))
                * _TOKEN_ID_DTYPE.itemsize
            ).tolist()
            for index, start, end in zip(indices, offsets, offsets[1:]):
                encoded[index] = id_bytes[start:end]
                if len(words[index]) <= _MAX_CACHED_WORD_BYTES:
                    cache[words[index]] = encoded[index]
        return encoded

    def _encode_word(self, word: str) -> list[int]:
        if (
            self._by_rank
            and len(word) <= _MAX_TIKTOKEN_LENGTH
            and not self._needs_tokenizer(word)
        ):
            return self._by_rank.encode_ordinary(word)
        return self._tokenizer.encode(word, add_special_tokens=False).ids
