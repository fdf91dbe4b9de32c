"""Data drift detection between staged files and previously loaded data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.feeds import JOB_POSTINGS
from hirelake.lake import Lake, WarehouseLake, open_lake
from hirelake.layers import silver
from hirelake.layers.bronze import BronzeTable
from hirelake.quality.profiles import count_missing_values
from hirelake.sources.replay import staging_folder
from hirelake.sources.stage import list_files
from hirelake.warehouse import Warehouse

# Minimum absolute z-score for a change to be statistically significant.
_SIGNIFICANT_Z = 3

_KEPT_ROW = "(kept row)"
_WHOLE_RECORD = "(whole record)"


def posting_delivery_drift(
    spark: SparkSession, source: str, stage: str | None = None, min_change: float = 0.05
) -> DataFrame:
    """Compare per-column null rates between staged postings and those already loaded.

    Cleaning silently turns dates or salaries in a new format into nulls, or drops their rows. Run this check before
    a refresh to detect that. Columns are measured after casting but before filtering. Two extra rows report the
    rates of dropped rows (``(kept row)``) and malformed records (``(whole record)``), which rise if a field is added
    or removed. A row is flagged as ``drifted`` if its rate changed by at least ``min_change`` and the change is
    statistically significant. The new files in ``stage`` (by default an export's archived files) are loaded into
    scratch space only.
    """
    lake = open_lake(spark, source)
    staged = _load_staged_postings(
        lake, staging_folder(spark, stage or source, JOB_POSTINGS)
    )
    loaded = (
        lake.warehouse.bronze(JOB_POSTINGS) if isinstance(lake, WarehouseLake) else None
    )
    pooled_rate = F.expr(
        "try_divide(loaded_nulls + staged_nulls, loaded_rows + staged_rows)"
    )
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * F.expr("try_divide(1, loaded_rows) + try_divide(1, staged_rows)")
    )
    rate_change = F.col("staged_null_share") - F.col("loaded_null_share")
    has_drifted = (F.abs(rate_change) >= min_change) & (
        F.abs("z_score") >= _SIGNIFICANT_Z
    )
    return (
        _compute_null_rates(lake.typed(JOB_POSTINGS), loaded, "loaded")
        .join(
            _compute_null_rates(
                silver.with_audit_columns(JOB_POSTINGS, staged.rows()), staged, "staged"
            ),
            "column_name",
        )
        .withColumn("z_score", F.try_divide(rate_change, F.sqrt(variance)))
        .withColumn("drifted", has_drifted.eqNullSafe(True))
        .drop("loaded_nulls", "staged_nulls")
    )


def _load_staged_postings(lake: Lake, stage: str) -> BronzeTable:
    files = list_files(lake.spark, stage)
    if isinstance(lake, WarehouseLake):
        files = lake.warehouse.bronze(JOB_POSTINGS).not_loaded(files)
    scratch_table = Warehouse(lake.spark).bronze(JOB_POSTINGS)
    scratch_table.load(stage, files)
    return scratch_table


def _compute_null_rates(
    typed_df: DataFrame, bronze: BronzeTable | None, prefix: str
) -> DataFrame:
    validity_flags = F.when(F.col("row_kept"), True).alias(_KEPT_ROW), F.lit(
        True
    ).alias(_WHOLE_RECORD)
    counts = count_missing_values(
        typed_df.select(*silver.TABLE_SPECS[JOB_POSTINGS].columns, *validity_flags)
    )
    malformed = F.when(
        F.col("column_name") == _WHOLE_RECORD, bronze.rejects().count() if bronze else 0
    ).otherwise(0)
    return counts.withColumns(
        {name: F.col(name) + malformed for name in ("row_count", "null_count")}
    ).select(
        "column_name",
        F.col("row_count").alias(f"{prefix}_rows"),
        F.col("null_count").alias(f"{prefix}_nulls"),
        F.try_divide("null_count", "row_count").alias(f"{prefix}_null_share"),
    )
