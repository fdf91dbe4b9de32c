"""Exactly-once streaming ingestion of files from the staging folder into bronze."""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirelake.feeds import FEEDS_BY_NAME, FEEDS
from hirelake.operators.frames import union_all
from hirelake.session import map_in_parallel
from hirelake.sources.replay import replay_stage
from hirelake.sources.scratch import materialized
from hirelake.sources.stage import list_files, stream_listing, target_table
from hirelake.streaming.common import await_all, start
from hirelake.warehouse import Warehouse


def start_bronze_load(
    warehouse: Warehouse,
    stage: str,
    every: str | None = None,
    after_load: Callable[[], None] = lambda: None,
) -> list[StreamingQuery]:
    """Stream the paths of new files to the batch loader, and call ``after_load`` after each load.

    Files are therefore parsed the same way regardless of size or load mode. Streaming and batch runs share one
    log of loaded files, so they can alternate on a table, and retrying a micro-batch adds no duplicates.
    """
    spark = warehouse.spark
    load_lock = threading.Lock()
    for feed in FEEDS:
        warehouse.bronze(feed).create()

    def load_files(listing: DataFrame) -> None:
        with load_lock, materialized(
            listing.dropna(subset="target_table").hint("rebalance")
        ) as files:
            if feeds := [
                FEEDS_BY_NAME[name]
                for (name,) in files.select("target_table").distinct().collect()
            ]:
                map_in_parallel(
                    spark, lambda feed: warehouse.bronze(feed).load(stage, files), feeds
                )
                after_load()

    def load_skipped_files() -> None:
        """Load files that file streams skip: empty ones, and those in folders starting with a dot or underscore."""
        skipped = list_files(spark, stage).filter(
            "size_bytes = 0 OR file_path RLIKE '(^|/)[._]'"
        )
        load_files(
            skipped.join(
                union_all(warehouse.bronze(feed).files() for feed in FEEDS),
                "file_path",
                "anti",
            )
        )

    writers = {
        "bronze": stream_listing(spark, stage).writeStream.foreachBatch(
            lambda files, _: load_files(files)
        )
    }
    if every:
        ticks = spark.readStream.format("rate").load()
        writers["bronze_overlooked"] = ticks.writeStream.foreachBatch(
            lambda _batch, _id: load_skipped_files()
        )
    else:
        load_skipped_files()
    return [start(writer, warehouse, name, every) for name, writer in writers.items()]


def stream_bronze_load_once(spark: SparkSession, source: str) -> DataFrame:
    """Replay an export's archived files through the bronze stream, with a restart, and return row counts per file."""
    warehouse = Warehouse(spark)
    for stage in replay_stage(spark, source):
        await_all(*start_bronze_load(warehouse, stage))
    paths = union_all(
        warehouse.bronze(feed).rows().select("file_path") for feed in FEEDS
    )
    counts = paths.groupBy("file_path").agg(F.count("*").alias("row_count"))
    return counts.select(
        "file_path", target_table("file_path").alias("target_table"), "row_count"
    )
