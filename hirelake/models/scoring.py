"""Sum token gains within each task, by broadcasting the part of the model that nearly every text needs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hirelake.sources.shipping import ship_library

_SCORING_BATCH_SIZE = 1024


def score_top_labels(
    texts: DataFrame, labels: pa.Table, gains: pa.Table, limit: int
) -> DataFrame:
    """Replace ``tokens`` and ``further`` with each text's top ``label`` values and their ``score`` and ``position``.

    A score is the sum of the label's ``prior``, its ``gain`` for each ``token``, and its gain in the optional
    ``further`` list column. Ties are broken by the order of ``labels``.
    """
    ship_library(texts.sparkSession)
    classes = labels["label"].combine_chunks()
    vocab = pc.unique(gains["token"])
    # The last column stays zero and is used for out-of-vocabulary tokens.
    matrix = np.zeros((len(classes), len(vocab) + 1))
    matrix[
        _lookup_indices(gains["label"], classes), _lookup_indices(gains["token"], vocab)
    ] = gains["gain"].to_numpy()
    model_bc = texts.sparkSession.sparkContext.broadcast(
        (classes, labels["prior"].to_numpy(), vocab, matrix)
    )
    base_schema = texts.drop("tokens", "further").schema

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _SCORING_BATCH_SIZE):
                chunk = batch.slice(start, _SCORING_BATCH_SIZE)
                yield _select_top_k(
                    chunk.select(base_schema.names),
                    _compute_score_matrix(chunk, *model_bc.value),
                    model_bc.value[0],
                    limit,
                )

    prediction_schema = StructType.fromDDL("label STRING, score DOUBLE, position INT")
    return texts.mapInArrow(
        score_batches, StructType([*base_schema, *prediction_schema])
    )


def _compute_score_matrix(
    texts: pa.RecordBatch,
    classes: pa.Array,
    priors: np.ndarray,
    vocab: pa.Array,
    matrix: np.ndarray,
) -> np.ndarray:
    """Return a score matrix with one row per text and one column per label."""
    token_indices = _lookup_indices(texts["tokens"].flatten(), vocab)
    lengths = _list_lengths(texts["tokens"])
    nonempty_rows = np.flatnonzero(lengths)
    offsets = (np.cumsum(lengths) - lengths)[nonempty_rows]
    sums = np.zeros((texts.num_rows, len(classes)))
    for label_index, gains in enumerate(matrix):
        sums[nonempty_rows, label_index] = np.add.reduceat(
            gains.take(token_indices), offsets
        )
    if "further" in texts.schema.names:
        labels, gains = texts["further"].flatten().flatten()
        row_indices = np.repeat(
            np.arange(texts.num_rows), _list_lengths(texts["further"])
        )
        sums[row_indices, _lookup_indices(labels, classes)] += gains.to_numpy()
    return np.round(priors + sums, 9)


def _select_top_k(
    texts: pa.RecordBatch, scores: np.ndarray, classes: pa.Array, limit: int
) -> pa.RecordBatch:
    top_k = np.argsort(-scores, axis=1, kind="stable")[:, :limit]
    row_indices, ranks = (
        indices.ravel() for indices in np.indices(top_k.shape, np.int32)
    )
    output = {
        "label": classes.take(top_k.ravel()),
        "score": scores[row_indices, top_k.ravel()],
        "position": ranks + 1,
    }
    return pa.record_batch(
        dict(zip(texts.schema.names, texts.take(row_indices).columns)) | output
    )


def _lookup_indices(
    values: pa.Array | pa.ChunkedArray, value_set: pa.Array
) -> np.ndarray:
    """Return each value's index in ``value_set``, or ``len(value_set)`` if it is not found."""
    return (
        pc.index_in(values, value_set)
        .fill_null(len(value_set))
        .to_numpy()
        .astype(np.intp)
    )


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()
