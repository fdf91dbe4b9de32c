"""Read exports: folders with one string-typed Parquet table per feed and an optional archive of staged files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.feeds import Feed
from hirelake.functions.evaluation import evaluate_once
from hirelake.functions.variants import quote_json_numbers, parse_json_variant
from hirelake.session import apply_query_settings
from hirelake.sources import filesystem
from hirelake.sources.stage import STREAM_OPTIONS

_ARCHIVE = "stage_files.parquet"
_ARCHIVE_SCHEMA = "file_path STRING, modified_at TIMESTAMP_NTZ, file_text STRING"


def read_feed_text(spark: SparkSession, export: str, feed: Feed) -> DataFrame:
    return spark.read.schema(feed.text_schema).parquet(
        filesystem.literal(f"{export}/{feed.name}.parquet")
    )


def as_bronze(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Convert exported rows, batch or streaming, to the feed's bronze schema."""
    apply_query_settings(raw_df.sparkSession)
    if not feed.is_json:
        return raw_df
    numbers_as_strings = F.try_parse_json(quote_json_numbers("data"))
    return raw_df.withColumns(
        {
            "data": evaluate_once(parse_json_variant("data")),
            "spelled": numbers_as_strings,
        }
    )


def read_feed(spark: SparkSession, export: str, feed: Feed) -> DataFrame:
    return as_bronze(read_feed_text(spark, export, feed), feed)


def stream_feed(spark: SparkSession, input_path: str, feed: Feed) -> DataFrame:
    """Stream a feed's raw rows from string-typed Parquet files as they arrive in ``input_path``."""
    reader = spark.readStream.schema(feed.text_schema).options(**STREAM_OPTIONS)
    return as_bronze(reader.parquet(filesystem.literal(input_path)), feed)


def has_archive(spark: SparkSession, export: str) -> bool:
    return filesystem.exists(spark, f"{export}/{_ARCHIVE}")


def read_archive(spark: SparkSession, export: str) -> DataFrame:
    """Read the archived staging folder as one row per file."""
    return spark.read.schema(_ARCHIVE_SCHEMA).parquet(
        filesystem.literal(f"{export}/{_ARCHIVE}")
    )
