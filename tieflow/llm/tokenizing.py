"""Batch tokenisation of texts, using a tokenizer file from the ``tokenizers`` library."""

import json
import os
from itertools import chain, compress, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tieflow.llm.arrays import (
    as_binary,
    to_python_list,
    lengths_to_offsets,
    from_binary,
)
from tieflow.llm.frames import broadcast

# Token ids are serialised as little-endian unsigned 32-bit integers, the layout that training data loaders memory-map.
ID_TYPE = "<u4"

_REMEMBERED_BYTES = 64 << 20
_BYTES_PER_ENTRY = 120
_WORDS_PER_CALL = 128


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> Broadcast:
    """Broadcast an ``Encoder``. The tokenizer file only needs to exist on the driver."""
    return broadcast(
        spark, Encoder(Path(tokenizer_path).read_text(encoding="utf-8"), end_id)
    )


class Encoder:
    """Encodes texts without adding special tokens, and appends ``end_id`` to each.

    A byte-level BPE never merges across the start of a whitespace run, or between a letter and a period or comma. Texts
    are therefore split into words at those boundaries, and only words missing from this worker's cache are tokenised.
    This produces the same ids at a fraction of the cost. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._definition = tokenizer_json
        self._end_id = end_id
        self._by_word = _is_plain_byte_level(json.loads(tokenizer_json))
        self._tokenizer: Tokenizer | None = None
        self._token_bytes = np.zeros(0, np.int64)
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat array, and the offsets that delimit each text."""
        if self._tokenizer is None:
            self._load()
        ids, offsets = (
            self._encode_by_word(texts)
            if self._by_word
            else self._encode_whole(to_python_list(texts))
        )
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _load(self) -> None:
        # Disable tokenizer parallelism by default, since Spark tasks already use every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(encoded), ID_TYPE), lengths_to_offsets(
            list(map(len, encoded))
        )

    def _encode_by_word(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = from_binary(texts)
        is_boundary = _find_word_boundaries(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = as_binary(data, word_offsets).dictionary_encode()
        ids, token_offsets = from_binary(
            self._look_up(to_python_list(words.dictionary)).take(words.indices), ID_TYPE
        )
        return ids, token_offsets[np.searchsorted(word_offsets, text_offsets)]

    def _look_up(self, words: list[bytes]) -> pa.BinaryArray:
        cached_ids = pa.array(list(map(self._known.get, words)), pa.binary())
        if not cached_ids.null_count:
            return cached_ids
        cache_misses = list(compress(words, to_python_list(cached_ids.is_null())))
        encoded = self._encode_words(cache_misses)
        self._known.update(zip(cache_misses, to_python_list(encoded), strict=True))
        self._known_bytes += (
            _BYTES_PER_ENTRY * len(cache_misses)
            + sum(map(len, cache_misses))
            + encoded.total_values_length
        )
        if self._known_bytes > _REMEMBERED_BYTES:
            self._forget_newest()
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), encoded)

    def _forget_newest(self) -> None:
        """Shrink the cache to 75% of its limit, evicting the newest entries since frequent words are cached early."""
        while self._known_bytes > _REMEMBERED_BYTES * 3 // 4:
            word, ids = self._known.popitem()
            self._known_bytes -= _BYTES_PER_ENTRY + len(word) + len(ids)

    def _encode_words(self, words: list[bytes]) -> pa.BinaryArray:
        """Encode words in batches, concatenated where safe, then split the ids per word using token byte lengths."""
        joined = b"".join(words)
        offsets = lengths_to_offsets(list(map(len, words)))
        is_split = ~_find_word_boundaries(np.frombuffer(joined, np.uint8))[offsets]
        is_split[::_WORDS_PER_CALL] = True
        ids, _ = self._encode_whole(
            [joined[start:stop].decode() for start, stop in pairwise(offsets[is_split])]
        )
        return as_binary(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets, from 0 to ``len(data)``, that are guaranteed to start a word."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20)
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three bytes starting with E1, E2 or E3.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    is_boundary[1:-1] |= ((data[1:] == ord(".")) | (data[1:] == ord(","))) & (
        data[:-1] - ord("a") < 26
    )
    return is_boundary


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and all(map(_is_within_word, config.get("added_tokens", ())))
    )


def _is_within_word(added_token: dict) -> bool:
    is_context_sensitive = (
        added_token["lstrip"] or added_token["rstrip"] or added_token["single_word"]
    )
    return (
        not is_context_sensitive
        and not _find_word_boundaries(
            np.frombuffer(added_token["content"].encode(), np.uint8)
        ).any()
    )
