"""Row previews of every warehouse object that avoid reading or joining full tables."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake import entities
from hirelake.feeds import FEEDS_BY_NAME, JOB_INDUSTRIES
from hirelake.lake import ExportLake, Lake, open_lake
from hirelake.layers import gold
from hirelake.operators.joins import left_join
from hirelake.operators.ranking import top_per_group
from hirelake.session import map_in_parallel
from hirelake.sources.export import read_feed_text
from hirelake.warehouse import OBJECTS

_SCHEMA = pa.schema(
    {
        "layer": pa.string(),
        "object_name": pa.string(),
        "position": pa.int32(),
        "row_json": pa.string(),
    }
)


def table_previews(spark: SparkSession, source: str, limit: int = 10) -> DataFrame:
    """Return up to ``limit`` rows of every bronze, silver and gold object as JSON, to spot-check a build.

    Each object is queried separately because ``take`` stops once it has read enough partitions, whereas a
    limit inside a larger query would open every file.
    """
    lake = open_lake(spark, source)

    def collect_preview(object_key: tuple[str, str]) -> list[dict]:
        row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
        json_rows = (
            _get_preview_source(lake, *object_key, limit).select(row_json).take(limit)
        )
        return [
            dict(zip(_SCHEMA.names, (*object_key, position, text)))
            for position, (text,) in enumerate(json_rows, 1)
        ]

    previews = [
        row for rows in map_in_parallel(spark, collect_preview, OBJECTS) for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(previews, _SCHEMA))


def _get_preview_source(lake: Lake, layer: str, name: str, limit: int) -> DataFrame:
    if isinstance(lake, ExportLake) and layer == "bronze":
        return read_feed_text(lake.spark, lake.export, FEEDS_BY_NAME[name])
    if isinstance(lake, ExportLake) and name in gold.FACTS:
        return _sample_facts(lake, name, limit)
    return lake.get(layer, name)


def _sample_facts(lake: Lake, fact_name: str, limit: int) -> DataFrame:
    """Build facts for a sample of postings or industry links, filtering by join key to avoid full-table shuffles."""

    def sample_matching_rows(
        df: DataFrame, join_key: str, key_values: DataFrame
    ) -> DataFrame:
        matching = df.filter(
            F.col(join_key).isin([value for (value,) in key_values.collect()])
        )
        return _pin_sample(
            top_per_group(matching, [join_key], [F.col(join_key)], limit)
        )

    def join_companies(postings: DataFrame) -> DataFrame:
        companies = sample_matching_rows(
            lake.gold("dim_companies"), "company_id", postings.select("company_id")
        )
        return gold.build_posting_facts(postings, companies, left_join)

    all_postings = entities.postings(lake).drop("description")
    if fact_name == "fact_job_postings":
        return join_companies(_pin_sample(all_postings.limit(limit)))
    job_industries = _pin_sample(lake.silver(JOB_INDUSTRIES).limit(limit))
    posting_facts = join_companies(
        sample_matching_rows(all_postings, "job_key", job_industries.select("job_id"))
    )
    return gold.build_industry_facts(job_industries, posting_facts, left_join)


def _pin_sample(sample: DataFrame) -> DataFrame:
    """Collect a nondeterministic sample to the driver so that every reuse sees the same rows."""
    return sample.sparkSession.createDataFrame(sample.toArrow(), sample.schema)
