"""Helpers for running vectorised functions over whole documents in Spark tasks, using size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hirelake.llm import ragged
from hirelake.operators.sizing import is_small
from hirelake.session import apply_query_settings
from hirelake.sources.shipping import ship_library

Columns = Sequence[pa.Array | np.ndarray | list]

BATCH_BYTES = 1 << 20

_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 8 << 20
_SMALL_CORPUS_MAX_BYTES = 24 << 20


def map_arrow_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``partition_fn`` to each partition's Arrow batches. It must yield the ``schema`` columns batch by batch."""
    prepare_session(df)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in partition_fn(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # Python workers are reused, so their memory pools would otherwise retain the peak allocation across tasks.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def annotate(
    df: DataFrame,
    compute_fn: Callable[[pa.Array], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
    source: str = "text",
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute_fn`` to the string or binary column ``source``.

    Nulls are passed to ``compute_fn`` as empty values. Input columns with the same name as a new column are replaced.
    All other columns are serialised through the Python worker, so select only the ones you need.
    """
    new_schema = StructType.fromDDL(schema)
    passthrough_indices = [
        i for i, name in enumerate(df.columns) if name.lower() not in new_schema.names
    ]
    output_fields = [*(df.schema[i] for i in passthrough_indices), *new_schema]

    def annotate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, texts in iter_text_batches(batches, batch_bytes):
            yield [*(batch.column(i) for i in passthrough_indices), *compute_fn(texts)]

    return map_arrow_partitions(
        _with_safe_column_names(df, source),
        annotate_partition,
        StructType(output_fields),
    )


def filter_rows(
    documents: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Annotate and filter documents by ``text`` using ``filter_fn``, returning only the original columns."""
    renamed_df = _with_safe_column_names(documents, "text")
    return filter_fn(renamed_df).select(*renamed_df.columns).toDF(*documents.columns)


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[pa.RecordBatch, pa.StringArray]]:
    """Yield ``(batch, texts)`` slices with at most ``max_bytes`` of text, replacing nulls in ``texts`` with "".

    A text that exceeds the limit is yielded whole in its own batch.
    """
    for batch in batches:
        is_binary = batch["text"].type in (pa.binary(), pa.large_binary())
        texts = (
            batch["text"].cast(pa.binary() if is_binary else pa.string()).fill_null("")
        )
        for row_slice in ragged.bounded_slices(
            pc.binary_length(texts).to_numpy(), max_bytes
        ):
            yield batch[row_slice], texts[row_slice]


def prepare_session(df: DataFrame) -> None:
    """Ship this package to the executors and set the Arrow batch size limit if it is not already configured."""
    spark = df.sparkSession
    apply_query_settings(spark)
    ship_library(spark)
    if spark.conf.get(_TRANSFER_SETTING, None) is None:
        spark.conf.set(_TRANSFER_SETTING, str(_TRANSFER_BYTES))


def repartition_small_corpus(documents: DataFrame) -> DataFrame:
    """Repartition a small corpus across all cores in a deterministic order. Larger corpora are not shuffled."""
    if not is_small(documents, _SMALL_CORPUS_MAX_BYTES):
        return documents
    num_partitions = documents.sparkSession.sparkContext.defaultParallelism
    return documents.repartition(num_partitions, "doc_id").sortWithinPartitions(
        "doc_id"
    )


def bounded_sample(df: DataFrame, limit: int, *keys: str | Column) -> DataFrame:
    """Return the ``limit`` rows with the lowest key hashes, a uniform sample that is independent of partitioning."""
    return df.orderBy(F.xxhash64(*keys), *keys).limit(limit)


def to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow array of lists, each of length ``width``, to a NumPy matrix with one row per list."""
    return pc.list_flatten(list_array).to_numpy(zero_copy_only=False).reshape(-1, width)


def _with_safe_column_names(df: DataFrame, source: str) -> DataFrame:
    """Rename ``source`` to ``text`` and give the other columns positional names that cannot collide or need quoting."""
    if source not in map(str.lower, df.columns):
        raise ValueError(f"there is no column named {source}")
    return df.toDF(
        *(
            "text" if name.lower() == source else f"_{i}"
            for i, name in enumerate(df.columns)
        )
    )
