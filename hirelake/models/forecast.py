"""Forecast the number of new postings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake import entities
from hirelake.feeds import JOB_POSTINGS
from hirelake.lake import open_lake
from hirelake.operators.joins import join_groups
from hirelake.sources.scratch import materialize


def posting_volume_forecast(
    spark: SparkSession,
    source: str,
    days: int = 28,
    level_half_life: float = 3.0,
    rhythm_half_life: float = 26.0,
) -> DataFrame:
    """Forecast daily new postings per work type, and backtest the last ``days`` days using only earlier data.

    Each forecast is the work type's daily level times a day-of-week factor. The factors are pooled across work types
    because rare types have too few postings to estimate their own seasonality. All history is used, with exponentially
    decaying weights. Half-lives are in weeks: short for the level, and long for the weekly seasonality.
    """
    listings = entities.listings(open_lake(spark, source).keyed(JOB_POSTINGS))
    counts = materialize(
        listings.groupBy("formatted_work_type", "listing_day").agg(
            F.count_distinct("job_key").alias("postings")
        )
    )
    first_day, last_day = counts.selectExpr(
        "unix_date(min(listing_day))", "unix_date(max(listing_day))"
    ).first()
    last_day = F.date_from_unix_date(F.lit(last_day))
    origins = F.create_map(
        F.lit("backtest"), F.date_sub(last_day, days), F.lit("future"), last_day
    )
    exploded_origins = F.explode(origins).alias("phase", "origin")

    age_days = F.datediff("origin", "listing_day")
    history = counts.select("*", exploded_origins).filter(age_days >= 0)
    history_days = F.unix_date("origin") - F.lit(first_day) + 1

    def decayed_postings(half_life: float) -> Column:
        return F.col("postings") * F.pow(0.5, F.floor(age_days / 7) / half_life)

    # Total weight of all days, including those without postings: a geometric series of full weeks plus a partial week.
    weekly_decay = 0.5 ** (1 / level_half_life)
    oldest_weight = F.pow(weekly_decay, F.floor(history_days / 7))
    total_weight = (
        7 * (1 - oldest_weight) / (1 - weekly_decay) + history_days % 7 * oldest_weight
    )
    level = F.sum(decayed_postings(level_half_life) / total_weight).alias("level")
    levels = history.groupBy("phase", "formatted_work_type").agg(level)
    weekday = F.weekday("listing_day").alias("weekday")
    seasonality = (
        history.groupBy("phase", weekday)
        .agg(F.sum(decayed_postings(rhythm_half_life)).alias("total"))
        .withColumn(
            "factor",
            7 * F.try_divide("total", F.sum("total").over(Window.partitionBy("phase"))),
        )
    )

    forecast_dates = F.sequence(F.date_add("origin", 1), F.date_add("origin", days))
    grid = counts.select("formatted_work_type").distinct().select("*", exploded_origins)
    grid = grid.withColumn("listing_day", F.explode(forecast_dates)).select(
        "*", weekday
    )
    grid = join_groups(grid, levels, ["phase", "formatted_work_type"], "left")
    grid = join_groups(grid, seasonality, ["phase", "weekday"], "left")
    grid = join_groups(grid, counts, ["formatted_work_type", "listing_day"], "left")
    return grid.fillna(0, ["level", "factor", "postings"]).select(
        "formatted_work_type",
        "listing_day",
        "phase",
        F.when(F.col("phase") == "backtest", F.col("postings")).alias(
            "actual_postings"
        ),
        (F.col("level") * F.col("factor")).alias("forecast_postings"),
    )
