"""Streaming aggregation of employee and follower count readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hirelake.entities import valid_headcounts, latest_headcounts
from hirelake.feeds import EMPLOYEE_COUNTS
from hirelake.layers import silver
from hirelake.sources.replay import replay_feeds
from hirelake.sources.tables import KeyedTable
from hirelake.streaming.common import await_all, start
from hirelake.warehouse import Warehouse


def latest_headcount_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(
        warehouse.spark, warehouse.folder("live", "latest_headcount"), ["company_id"]
    )


def start_latest_headcount(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert one row per company into :func:`latest_headcount_table` from a stream of raw readings.

    State is one small row per company, and readings are partially aggregated before the shuffle. The
    stream emits totals rather than increments, so micro-batch writes are idempotent.
    """
    readings = valid_headcounts(silver.clean_feed(EMPLOYEE_COUNTS, raw))
    table = latest_headcount_table(warehouse)
    writer = latest_headcounts(readings, "company_id").writeStream.outputMode("update")
    return start(
        writer.foreachBatch(lambda updates, _: table.upsert(updates)),
        warehouse,
        "latest_headcount",
        every,
    )


def stream_latest_headcount(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replay an export's readings out of order, with restarts, and return the latest counts per company."""
    warehouse = Warehouse(spark, target)
    if latest_headcount_table(warehouse).exists():
        raise FileExistsError(
            f"{warehouse.path} already has headcounts; a replay would count their readings again"
        )
    for (raw,) in replay_feeds(spark, source, [EMPLOYEE_COUNTS]):
        await_all(start_latest_headcount(warehouse, raw))
    return latest_headcount_table(warehouse).read()
