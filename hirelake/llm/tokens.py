"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library.

Columns named ``ids`` are binary: little-endian unsigned 32-bit integers, the layout that a trainer memory-maps.
"""

import json
import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from hirelake.llm import ragged
from hirelake.sources import filesystem

ID_DTYPE = np.dtype("<u4")
ID_LIST_TYPE = pa.list_(pa.uint32())
BATCH_BYTES = 1 << 19
BPE_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

_MAX_TOKENIZER_FILE_BYTES = 64 << 20
_WORDS_PER_STRING = 24
# Latin, Greek or Cyrillic letters after an optional space.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏά-ώЀ-ҁ]+$"

# Encoder cache: 24 MB of slots, each pointing to a text segment's token ids in a 32 MB pool.
_CACHE_SLOT_DTYPE = np.dtype(
    [("head", "u8"), ("tail", "u8"), ("start", "u4"), ("size", "u4")]
)
_SLOT_BITS = 20
_POOLED_IDS = 1 << 23
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)

# A split pattern whose matches never contain whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalisers and pre-tokenisers that treat a word and the space or punctuation after it independently.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_BYTE_MAPPER = {"type": "ByteLevel", "add_prefix_space": False}


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a tokenizer file (at most 64 MB) so that executors do not need a local copy."""
    definition = (
        filesystem.read_text(spark, path)
        if urlsplit(path).scheme
        else Path(path).read_text("utf-8")
    )
    if len(definition) > _MAX_TOKENIZER_FILE_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer file")
    return spark.sparkContext.broadcast(definition)


class TextEncoder:
    """Caching batch encoder that calls ``encode`` only for text segments that miss the cache.

    If the tokenizer is known to encode words independently, texts are split at word boundaries, and most segments
    are common words. With any other tokenizer, each text is a single segment. The ids are the same either way.

    The cache is direct-mapped with a fixed number of slots. Each slot stores the full key of the last short segment
    that hashed to it, so a collision costs time but never produces wrong ids.
    """

    def __init__(
        self, settings: dict, encode: Callable[[pa.StringArray], pa.ListArray]
    ):
        self._cut = _is_wordwise(settings)
        self._encode = encode
        self._forget()

    def __call__(
        self, texts: pa.StringArray, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts and their offsets, appending ``end_id`` to each text if given."""
        segments, text_offsets = (
            _split_after_words(texts)
            if self._cut
            else (texts, np.arange(len(texts) + 1))
        )
        starts, sizes = self._places_in_pool(segments)
        ids = self._pool.take(ragged.concat_ranges(starts, sizes))
        offsets = ragged.offsets_from_sizes(sizes)[text_offsets]
        if self._pooled >= _POOLED_IDS:
            self._forget()
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _forget(self) -> None:
        self._slots = np.zeros(1 << _SLOT_BITS, _CACHE_SLOT_DTYPE)
        self._pool, self._pooled = np.empty(_POOLED_IDS, np.uint32), 0

    def _places_in_pool(
        self, segments: pa.StringArray
    ) -> tuple[np.ndarray, np.ndarray]:
        head, tail, is_too_long = _to_cache_keys(segments)
        slot_indices = (
            (head * _HASH_MULTIPLIER ^ tail) * _HASH_MULTIPLIER
            >> np.uint64(64 - _SLOT_BITS)
        ).view(np.int64)
        entries = self._slots.take(slot_indices)
        misses = np.flatnonzero(
            (entries["head"] != head) | (entries["tail"] != tail) | is_too_long
        )

        codes, distinct = ragged.factorize(segments.take(misses))
        offsets = self._add_to_pool(self._encode(distinct))
        new_entries = (
            head[misses],
            tail[misses],
            offsets[codes],
            np.diff(offsets)[codes],
        )
        self._slots[slot_indices[misses]] = entries[misses] = np.rec.fromarrays(
            new_entries, _CACHE_SLOT_DTYPE
        )
        return entries["start"].astype(np.int64), entries["size"].astype(np.int64)

    def _add_to_pool(self, lists: pa.ListArray) -> np.ndarray:
        offsets = self._pooled + ragged.offsets_from_sizes(
            lists.value_lengths().to_numpy()
        )
        if offsets[-1] > len(self._pool):
            self._pool = np.resize(self._pool, offsets[-1])
        self._pool[offsets[0] : offsets[-1]], self._pooled = (
            lists.flatten().to_numpy(),
            offsets[-1],
        )
        return offsets


class _LibraryEncoder:
    """Segment encoder backed by the ``tokenizers`` library, with no special tokens, truncation or padding."""

    def __init__(self, definition: str, settings: dict):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = _separator_id(settings)
        self._merger = Tokenizer(self._tokenizer.model)
        self._merger.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)

    def __call__(self, segments: pa.StringArray) -> pa.ListArray:
        if self._separator is None:
            return _encode_batch(self._tokenizer, segments)
        is_word = pc.match_substring_regex(segments, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        parts = self._words(segments.filter(is_word)), _encode_batch(
            self._tokenizer, segments.filter(~is_word)
        )
        return pa.concat_arrays(parts).take(np.argsort(~is_word, stable=True).argsort())

    def _words(self, words: pa.StringArray) -> pa.ListArray:
        """Encode plain words, which need no splitting. Joining them with a byte that never merges halves the cost."""
        group_offsets = np.append(
            np.arange(0, len(words), _WORDS_PER_STRING), len(words)
        )
        joined_words = pc.binary_join_element_wise(
            pc.binary_join(ragged.to_list_array(words, group_offsets), "\0"), "", "\0"
        )
        ids = _encode_batch(self._merger, joined_words).flatten().to_numpy()
        word_ends = np.flatnonzero(ids == self._separator)
        return ragged.to_list_array(
            np.delete(ids, word_ends),
            np.append(0, word_ends - np.arange(len(word_ends))),
        )


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> TextEncoder:
    """Return an encoder backed by ``tokenizers``. Each Python worker reuses the encoder and its cache across tasks."""
    settings = json.loads(definition)
    return TextEncoder(settings, _LibraryEncoder(definition, settings))


def serialise_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Serialise token ids into a binary ``ids`` column with one value per sequence."""
    buffers = [
        None,
        pa.py_buffer((offsets * ID_DTYPE.itemsize).astype(np.int32)),
        pa.py_buffer(ids.astype(ID_DTYPE)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def deserialise_ids(column: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise a binary ``ids`` column into token ids and their offsets."""
    data, offsets = ragged.utf8_bytes(column)
    if (offsets % ID_DTYPE.itemsize).any():
        raise ValueError("ids must take four bytes each")
    return data.view(ID_DTYPE), offsets // ID_DTYPE.itemsize


def _is_wordwise(settings: dict) -> bool:
    def get_steps(component: dict | None, steps_key: str) -> list[dict]:
        return component.get(steps_key, [component]) if component else []

    def matches_any(step: dict, *specs: dict) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    first_step, *remaining_steps = get_steps(
        settings["pre_tokenizer"], "pretokenizers"
    ) or [{}]
    added_tokens = pa.array(
        [token["content"] for token in settings["added_tokens"]], pa.string()
    )
    return (
        all(
            matches_any(step, *_WORDWISE_NORMALIZERS)
            for step in get_steps(settings["normalizer"], "normalizers")
        )
        and matches_any(first_step, *_WORD_SPLITTERS)
        and all(matches_any(step, _BYTE_MAPPER) for step in remaining_steps)
        and not any(
            token[option]
            for token in settings["added_tokens"]
            for option in ADDED_TOKEN_OPTIONS
        )
        and len(_split_after_words(added_tokens)[0]) == len(added_tokens)
    )


def _split_after_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts at word boundaries, returning all segments and the index of each text's first segment."""
    data, offsets = ragged.utf8_bytes(texts)
    # Printable ASCII and two-byte characters from U+00C0 onwards are never whitespace.
    is_printable = (data > ord(" ")) & (data <= ord("~"))
    can_end_word = is_printable | np.append(False, data >= 0xC3)[:-1]
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_newline = data == ord("\n")

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = can_end_word[:-1] & (is_newline | (data == ord(" ")))[1:]
    is_boundary[1:-1] |= is_letter[:-1] & ((data == ord(".")) | (data == ord(",")))[1:]
    is_boundary[2:-1] |= is_printable[:-2] & is_newline[1:-1] & is_printable[2:]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    segments = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return segments, boundaries.searchsorted(offsets)


def _to_cache_keys(
    segments: pa.StringArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's head (first 8 bytes), tail (next 7 bytes and length), and whether it exceeds 15 bytes."""
    data, offsets = ragged.utf8_bytes(segments)
    starts = offsets[:-1].astype(np.int64)
    lengths = np.minimum(np.diff(offsets), 16).astype(np.int64)
    uint64_windows = np.ndarray(
        len(data) + 9, "<u8", np.append(data, np.zeros(16, np.uint8)), strides=1
    )
    head = uint64_windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    tail = uint64_windows[starts + 8] & _LOW_BYTE_MASKS.take(lengths - 8, mode="clip")
    return head, tail << np.uint64(8) | lengths.view(np.uint64), lengths == 16


def _encode_batch(tokenizer: Tokenizer, texts: pa.StringArray) -> pa.ListArray:
    encodings = tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
    return pa.array([encoding.ids for encoding in encodings], ID_LIST_TYPE)


def _separator_id(settings: dict) -> int | None:
    """Return the NUL byte's token id if it never merges and plain words need only byte-level BPE, else None."""
    model = settings["model"]
    is_plain_bpe = (
        _is_wordwise(settings)
        and (settings["normalizer"], settings["pre_tokenizer"]["type"], model["type"])
        == (None, "ByteLevel", "BPE")
        and not any(
            model.get(option) for option in (*BPE_OPTIONS, "end_of_word_suffix")
        )
        and not any(
            token["content"].replace(" ", "a").isalpha()
            for token in settings["added_tokens"]
        )
    )
    nul_token = ByteLevel(add_prefix_space=False).pre_tokenize_str("\0")[0][0]
    return (
        model["vocab"][nul_token]
        if is_plain_bpe
        and [token for token in model["vocab"] if nul_token in token] == [nul_token]
        else None
    )
