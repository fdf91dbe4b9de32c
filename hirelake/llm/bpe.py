"""Byte-pair encoding (BPE) and decoding using an index of pair occurrences.

Each task processes its partition in batches of a few megabytes. It concatenates previously unseen words and indexes
the positions of every mergeable pair by merge rank. It then processes the indexed ranks in ascending order, applying
each merge at all of its positions at once and adding the resulting pairs to the index. Each word is scanned only
once.
"""

import heapq
import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from hirelake.llm import ragged, tokens
from hirelake.llm.batches import Columns, annotate
from hirelake.llm.characters import code_points

_SENTINEL = -1
_BATCH_BYTES = 2 << 20


def encode_texts(
    documents: DataFrame, tokenizer_path: str, and_decode: bool = False
) -> DataFrame:
    """Tokenise each ``text`` in full and add the ``ids`` and ``n_tokens`` columns.

    The output matches the ``tokenizers`` library with no special tokens added. The tokenizer file's normaliser and
    pre-tokeniser split the text into words, and this module applies the merges. Null or empty text produces no ids.
    Rows are encoded independently, so duplicates are kept and empty input gives empty output. Existing columns are
    preserved unless they share a name with a new one. Set ``and_decode`` to add the output of :func:`decode_ids` in
    the same pass, which avoids a second Python worker per task.
    """
    definition = tokens.broadcast_tokenizer(documents.sparkSession, tokenizer_path)
    _require_plain_bpe(json.loads(definition.value))

    def encode_batch(texts: pa.StringArray) -> Columns:
        ids, offsets = _get_encoder(definition.value)(texts)
        decoded = [_get_decoder(definition.value)(ids, offsets)] if and_decode else []
        return [tokens.serialise_ids(ids, offsets), np.diff(offsets), *decoded]

    schema = "ids BINARY, n_tokens BIGINT" + (", decoded STRING" if and_decode else "")
    return annotate(documents, encode_batch, schema, _BATCH_BYTES)


def decode_ids(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, matching the ``tokenizers`` library and keeping special tokens.

    Out-of-vocabulary ids are skipped and null ids decode to an empty string. Any existing ``decoded`` column is
    replaced.
    """
    definition = tokens.broadcast_tokenizer(df.sparkSession, tokenizer_path)

    def decode_batch(ids: pa.BinaryArray) -> Columns:
        return [_get_decoder(definition.value)(*tokens.deserialise_ids(ids))]

    return annotate(df, decode_batch, "decoded STRING", source="ids")


class MergeTable:
    """BPE merge rules indexed by rank, each mapping a pair of token ids to the merged id."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str] | str]):
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        ids = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self.left, self.right, self.merged = np.array(ids, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(ids))
        max_rank_by_token = np.full(max(vocabulary.values()) + 1, _SENTINEL)
        np.maximum.at(max_rank_by_token, self.merged, ranks)
        if (
            np.maximum(max_rank_by_token[self.left], max_rank_by_token[self.right])
            >= ranks
        ).any():
            raise ValueError(
                "every merge must come after those that make its two parts"
            )
        keys = self.left << 32 | self.right
        self._ranks = np.append(np.argsort(keys), _SENTINEL)
        self._keys = np.append(np.sort(keys), np.iinfo(np.int64).max)

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or -1 if it has no merge rule."""
        keys = left << 32 | right
        indices = self._keys.searchsorted(keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], _SENTINEL)


class PairIndex:
    """Index of pair positions by pending merge rank, over non-empty words stored as linked lists of symbols."""

    def __init__(
        self, merge_table: MergeTable, symbols: np.ndarray, offsets: np.ndarray
    ):
        self._table = merge_table
        self._symbols = symbols.astype(np.int64)
        self._offsets = offsets
        positions = np.arange(len(symbols))
        self._before = positions - 1
        self._after = positions + 1
        self._before[offsets[:-1]] = self._after[offsets[1:] - 1] = _SENTINEL
        self._lists: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        self._enter(positions)

    def merge_all(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges in rank order and return the resulting token ids and word offsets."""
        while self._active:
            self._merge(heapq.heappop(self._active))
        keep_mask = self._symbols != _SENTINEL
        return (
            self._symbols[keep_mask],
            ragged.offsets_from_sizes(keep_mask)[self._offsets],
        )

    def _enter(self, positions: np.ndarray) -> None:
        """Index the pairs starting at ``positions`` by merge rank."""
        positions = positions[self._after[positions] != _SENTINEL]
        ranks = self._table.ranks_of(
            self._symbols[positions], self._symbols[self._after[positions]]
        )
        order = ranks.argsort()
        positions, ranks = positions[order], ranks[order]
        starts = np.flatnonzero(
            ranks != np.concatenate([[_SENTINEL], ranks[:-1]])
        ).tolist()
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self._lists:
                self._lists[rank] = []
                heapq.heappush(self._active, rank)
            self._lists[rank].append(positions[start:stop])

    def _merge(self, rank: int) -> None:
        symbols = self._symbols
        prev_ptr = self._before
        next_ptr = self._after
        left_id = self._table.left[rank]
        right_id = self._table.right[rank]
        left_pos = np.sort(np.concatenate(self._lists.pop(rank)))
        # Drop stale entries, where a lower-ranked merge has already consumed one of the two symbols.
        left_pos = left_pos[
            (symbols[left_pos] == left_id) & (symbols[next_ptr[left_pos]] == right_id)
        ]
        if left_id == right_id:
            left_pos = self._without_overlaps(left_pos)
        if not len(left_pos):
            return
        right_pos = next_ptr[left_pos]
        next_pos = next_ptr[right_pos]
        symbols[left_pos], symbols[right_pos], next_ptr[left_pos] = (
            self._table.merged[rank],
            _SENTINEL,
            next_pos,
        )
        prev_ptr[next_pos[next_pos != _SENTINEL]] = left_pos[next_pos != _SENTINEL]
        prev_pos = prev_ptr[left_pos]
        is_new = (prev_pos != _SENTINEL) & (
            prev_pos != np.append(_SENTINEL, left_pos[:-1])
        )
        self._enter(np.concatenate([left_pos, prev_pos[is_new]]))

    def _without_overlaps(self, left_pos: np.ndarray) -> np.ndarray:
        """Remove overlaps in runs of a repeated symbol by keeping every other pair, starting from the left."""
        indices = np.arange(len(left_pos))
        overlaps_prev = np.concatenate(
            [[False], self._after[left_pos[:-1]] == left_pos[1:]]
        )[: len(left_pos)]
        return left_pos[
            (indices - np.maximum.accumulate(np.where(overlaps_prev, 0, indices))) % 2
            == 0
        ]


class _WordEncoder:
    """Pre-tokenises texts into words, maps their characters to initial token ids and applies the BPE merges."""

    def __init__(self, settings: dict):
        model = settings["model"]
        self._table = MergeTable(model["vocab"], model["merges"])
        self._inner = _build_char_id_lookup(model["vocab"], "")
        self._last = _build_char_id_lookup(
            model["vocab"], model.get("end_of_word_suffix") or ""
        )
        self._added = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._split_at_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        pipeline = _build_text_pipeline(settings)
        self._normalize = (
            pipeline.normalizer.normalize_str if pipeline.normalizer else str
        )
        self._split = (
            pipeline.pre_tokenizer.pre_tokenize_str
            if pipeline.pre_tokenizer
            else lambda text: [(text, None)]
        )

    def __call__(self, texts: pa.StringArray) -> pa.ListArray:
        words, added_token_ids, text_offsets = [], {}, [0]
        for text in texts.to_pylist():
            for segment in self._split_at_added(text):
                if segment in self._added:
                    added_token_ids[len(words)] = self._added[segment]
                    words.append(segment[0])
                else:
                    words += [
                        word
                        for word, _ in self._split(self._normalize(segment))
                        if word
                    ]
            text_offsets.append(len(words))

        codepoints, offsets = code_points(pa.array(words, pa.string()))
        symbols = self._inner.take(codepoints, mode="clip")
        symbols[offsets[1:] - 1] = self._last.take(
            codepoints[offsets[1:] - 1], mode="clip"
        )
        # Each added token is represented in the word list by a single-character placeholder.
        symbols[offsets[list(added_token_ids)]] = list(added_token_ids.values())
        # Drop out-of-vocabulary characters, and any words that become empty as a result.
        offsets, inverse = np.unique(
            ragged.offsets_from_sizes(symbols != _SENTINEL)[offsets],
            return_inverse=True,
        )
        ids, offsets = PairIndex(
            self._table, symbols[symbols != _SENTINEL], offsets
        ).merge_all()
        return ragged.to_list_array(
            ids.astype(np.uint32), offsets[inverse[text_offsets]]
        )


class _Decoder:
    def __init__(self, settings: dict):
        id_to_token = {
            token_id: token for token, token_id in settings["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in settings["added_tokens"]
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 2)],
            pa.string(),
        )
        self._is_known = self._tokens.is_valid().to_numpy(zero_copy_only=False)
        self._finish = _build_text_pipeline(settings).decoder

    def __call__(self, ids: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
        in_vocab = self._is_known.take(ids, mode="clip")
        sequences = ragged.to_list_array(
            self._tokens.take(ids[in_vocab]),
            ragged.offsets_from_sizes(in_vocab)[offsets],
        )
        if self._finish is None:
            return pc.binary_join(sequences, " ")
        return pa.array(
            [self._finish.decode(sequence) for sequence in sequences.to_pylist()],
            pa.string(),
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> tokens.TextEncoder:
    settings = json.loads(definition)
    return tokens.TextEncoder(settings, _WordEncoder(settings))


@lru_cache(maxsize=1)
def _get_decoder(definition: str) -> _Decoder:
    return _Decoder(json.loads(definition))


def _build_text_pipeline(settings: dict) -> Tokenizer:
    """Build a tokenizer with the configured normaliser, pre-tokeniser and decoder, but an empty model."""
    overrides = {
        "added_tokens": [],
        "post_processor": None,
        "model": {"type": "BPE", "vocab": {}, "merges": []},
    }
    return Tokenizer.from_str(json.dumps(settings | overrides))


def _build_char_id_lookup(vocabulary: dict[str, int], suffix: str) -> np.ndarray:
    """Build a lookup table from code point to the token id of that character followed by ``suffix``.

    The last entry is a sentinel that covers all higher code points.
    """
    char_ids = {
        ord(token[0]): token_id
        for token, token_id in vocabulary.items()
        if token and token[1:] == suffix
    }
    lookup = np.full(max(char_ids, default=0) + 2, _SENTINEL)
    lookup[list(char_ids)] = list(char_ids.values())
    return lookup


def _require_plain_bpe(settings: dict) -> None:
    model = settings["model"]
    if model["type"] != "BPE":
        raise ValueError(f"the tokenizer's model is {model['type']}, not BPE")
    unsupported = {option for option in tokens.BPE_OPTIONS if model.get(option)}
    unsupported |= {
        option
        for token in settings["added_tokens"]
        for option in tokens.ADDED_TOKEN_OPTIONS
        if token[option]
    }
    if unsupported:
        raise ValueError(
            f"the tokenizer uses options that are not supported: {', '.join(sorted(unsupported))}"
        )
