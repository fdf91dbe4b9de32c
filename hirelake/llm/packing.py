"""Harmonic bin packing of tokenised documents into training sequences (Lee and Lee, 1985).

A piece longer than 1/(k+1) of the sequence capacity and no longer than 1/k belongs to size class k, and a sequence
of that class holds exactly k pieces. Partitions are packed independently, so packing adds no shuffle to
tokenisation, and each task holds only one open sequence per size class.
"""

from collections.abc import Callable, Iterator
from itertools import accumulate, count
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm import tokens
from hirelake.llm.batches import Columns, map_arrow_partitions, iter_text_batches

_SEQUENCES_PER_PARTITION = 1 << 32
_PIECE_SCHEMA = """doc_id {id_type}, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY, sequence_id BIGINT,
    offset BIGINT"""
_SEQUENCE_SCHEMA = "sequence_id BIGINT, n_tokens BIGINT, ids BINARY, doc_ids ARRAY<{id_type}>, lengths ARRAY<BIGINT>"


class Piece(NamedTuple):
    doc_id: Any
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 2048,
    classes: int = 12,
    max_padding: float = 0.02,
) -> DataFrame:
    """Tokenise each ``text``, append ``eos_id``, and pack the result into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the document, the document's token count
    ``doc_tokens``, the piece's token ``ids``, its ``sequence_id`` and its ``offset`` in that sequence. Every token
    belongs to exactly one piece, and the pieces of a sequence are contiguous from offset 0. See
    :func:`compute_piece_lengths` for ``max_padding``.

    Null or empty text yields only the EOS token. Every row is treated as a document, including duplicates and rows
    with a null id. Other columns are ignored, and empty input gives empty output. Sequence ids are unique but not
    consecutive. They depend on input partitioning and row order, so a task that rereads its files produces the same
    output.
    """

    def to_piece_rows(sequence_id: int, pieces: list[Piece]) -> Iterator[tuple]:
        offsets = accumulate((piece.length for piece in pieces), initial=0)
        return ((*piece, sequence_id, offset) for piece, offset in zip(pieces, offsets))

    return _pack_partitions(
        documents,
        tokenizer_path,
        eos_id,
        capacity,
        classes,
        max_padding,
        to_piece_rows,
        _PIECE_SCHEMA,
    )


def pack_sequences(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    pad_id: int,
    capacity: int = 2048,
    classes: int = 12,
    max_padding: float = 0.02,
) -> DataFrame:
    """Pack documents as in :func:`pack_documents`, returning one row per training sequence without a shuffle.

    ``ids`` holds the pieces' ``n_tokens`` token ids, right-padded to ``capacity`` with ``pad_id`` unless ``n_tokens``
    is a power of two. ``doc_ids`` and ``lengths`` list the pieces in order, for masking attention between them.
    """

    def to_sequence_rows(sequence_id: int, pieces: list[Piece]) -> Iterator[tuple]:
        n_tokens = _total_length(pieces)
        padding = np.full(
            0 if n_tokens.bit_count() == 1 else capacity - n_tokens,
            pad_id,
            tokens.ID_DTYPE,
        )
        token_ids = b"".join(piece.ids for piece in pieces) + padding.tobytes()
        yield sequence_id, n_tokens, token_ids, [piece.doc_id for piece in pieces], [
            piece.length for piece in pieces
        ]

    return _pack_partitions(
        documents,
        tokenizer_path,
        eos_id,
        capacity,
        classes,
        max_padding,
        to_sequence_rows,
        _SEQUENCE_SCHEMA,
    )


def compute_piece_lengths(
    n_tokens: int, capacity: int, classes: int, max_padding: float
) -> list[int]:
    """Return the piece lengths for splitting a document of ``n_tokens`` tokens.

    Full sequences are split off first. The remainder stays in one piece if the padding in its slot is at most
    ``max_padding * n_tokens``. Otherwise a piece that exactly fills a slot of the next size class is split off, and
    the process repeats. With ``max_padding=1``, only documents longer than ``capacity`` are split.
    """
    n_full, remainder = divmod(n_tokens, capacity)
    lengths = [capacity] * n_full
    while remainder:
        size_class = capacity // remainder
        fits = (
            size_class >= classes
            or capacity // size_class - remainder <= max_padding * n_tokens
        )
        lengths.append(remainder if fits else capacity // (size_class + 1))
        remainder -= lengths[-1]
    return lengths


class HarmonicPacker:
    """Bin packer with one open sequence per size class. The last class includes all shorter pieces, using next-fit."""

    def __init__(self, capacity: int, classes: int):
        self._capacity, self._classes = capacity, classes
        self._open: dict[int, list[Piece]] = {}
        self._short: list[Piece] = []
        self._short_length = 0

    def add(self, piece: Piece) -> list[Piece] | None:
        """Add a piece and return the sequence closed as a result, if any."""
        size_class = self._capacity // piece.length
        if size_class < self._classes:
            self._open.setdefault(size_class, []).append(piece)
            return (
                self._open.pop(size_class)
                if len(self._open[size_class]) == size_class
                else None
            )
        closed = None
        if self._short_length + piece.length > self._capacity:
            closed, self._short, self._short_length = self._short, [], 0
        self._short.append(piece)
        self._short_length += piece.length
        return closed

    def finish(self) -> list[list[Piece]]:
        """Return the remaining open sequences, merged where possible using first-fit decreasing."""
        closed: list[list[Piece]] = []
        for pieces in sorted(
            filter(None, [*self._open.values(), self._short]),
            key=_total_length,
            reverse=True,
        ):
            target = next(
                (
                    other
                    for other in closed
                    if _total_length(other) + _total_length(pieces) <= self._capacity
                ),
                None,
            )
            if target:
                target.extend(pieces)
            else:
                closed.append(pieces)
        return closed


def _pack_partitions(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int,
    classes: int,
    max_padding: float,
    to_rows: Callable[[int, list[Piece]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Pack each partition, calling ``to_rows`` with each closed sequence's id and pieces to build the output."""
    if capacity < 1 or classes < 2:
        raise ValueError(
            "packing needs a capacity of at least 1 and at least 2 classes"
        )
    tokenizer_broadcast = tokens.broadcast_tokenizer(
        documents.sparkSession, tokenizer_path
    )

    def iter_pieces(doc_ids: list, texts: pa.StringArray) -> Iterator[Piece]:
        token_ids, offsets = tokens.library_encoder(tokenizer_broadcast.value)(
            texts, eos_id
        )
        for doc_id, doc_start, doc_stop in zip(
            doc_ids, offsets.tolist(), offsets[1:].tolist()
        ):
            doc_token_ids = token_ids[doc_start:doc_stop].astype(
                tokens.ID_DTYPE, copy=False
            )
            lengths = compute_piece_lengths(
                len(doc_token_ids), capacity, classes, max_padding
            )
            for start, length in zip(accumulate(lengths, initial=0), lengths):
                yield Piece(
                    doc_id,
                    start,
                    length,
                    len(doc_token_ids),
                    doc_token_ids[start : start + length].tobytes(),
                )

    def to_columns(
        sequences: list[list[Piece]], sequence_ids: Iterator[int]
    ) -> Iterator[Columns]:
        if rows := [
            row for pieces in sequences for row in to_rows(next(sequence_ids), pieces)
        ]:
            yield [list(column) for column in zip(*rows)]

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        packer = HarmonicPacker(capacity, classes)
        sequence_ids = None
        for batch, texts in iter_text_batches(batches, tokens.BATCH_BYTES):
            sequence_ids = sequence_ids or count(
                batch["partition"][0].as_py() * _SEQUENCES_PER_PARTITION
            )
            closed = filter(
                None, map(packer.add, iter_pieces(batch["doc_id"].to_pylist(), texts))
            )
            yield from to_columns(list(closed), sequence_ids)
        yield from to_columns(packer.finish(), sequence_ids or count())

    id_type = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select(
        "doc_id", "text", F.spark_partition_id().alias("partition")
    )
    return map_arrow_partitions(texts, pack_partition, schema.format(id_type=id_type))


def _total_length(pieces: list[Piece]) -> int:
    return sum(piece.length for piece in pieces)
