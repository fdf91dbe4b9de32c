"""Test that fact corrections and later reads shuffle only the affected jobs' rows, not whole tables."""

import pytest
from pyspark.sql import DataFrame

from hirelake.feeds import COMPANIES, JOB_INDUSTRIES, JOB_POSTINGS
from hirelake.lake import open_lake
from hirelake.operators.sizing import SMALL_INPUT_SETTING
from hirelake.plans.corrections import recompute_affected_facts
from hirelake.sources import scratch
from hirelake.sources.tables import KeyedTable
from tests.comparing import assert_same_rows, make_df, collect_tuples
from tests.exports import make_posting, write_export


@pytest.fixture
def as_if_large(set_conf):
    set_conf(SMALL_INPUT_SETTING, 0)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)


def count_max_shuffle_rows(df: DataFrame) -> int:
    """Execute the query and return the row count of its largest shuffle."""

    def visit(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return visit(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return visit(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return max(
            [
                records_written,
                *(
                    visit(node.children().apply(i))
                    for i in range(node.children().size())
                ),
            ]
        )

    df.collect()
    return visit(df._jdf.queryExecution().executedPlan())


def test_corrections_shuffle_only_rows_of_affected_jobs(
    spark, tmp_path, as_if_large, monkeypatch
):
    postings = [
        make_posting(job_id, company_name=str(job_id % 50)) for job_id in range(2000)
    ]
    export = write_export(
        tmp_path,
        job_postings=[
            *postings,
            make_posting("draft", company_name="7"),
            make_posting("7.0", company_name="8"),
        ],
        companies=[
            {"company_id": company_id, "company_size": 1}
            for company_id in [*range(50), 7]
        ],
        job_industries=[
            {"job_id": job_id, "industry_id": 4} for job_id in [*range(2000), None]
        ],
    )
    lake = open_lake(spark, export)
    shuffle_sizes = []
    original_store = scratch._stored

    def record_shuffle_size(df: DataFrame) -> DataFrame:
        shuffle_sizes.append(count_max_shuffle_rows(df))
        return df

    monkeypatch.setattr(
        scratch,
        "_stored",
        lambda df, folder: original_store(record_shuffle_size(df), folder),
    )
    added = lake.silver(JOB_POSTINGS).filter("job_id = '3'"), lake.silver(
        COMPANIES
    ).filter("company_id = 7")
    posting_facts = lake.gold("fact_job_postings").filter(
        "job_id = '3' OR company_name = '7'"
    )
    assert_same_rows(
        record_shuffle_size(
            recompute_affected_facts(lake, "fact_job_postings", *added)
        ),
        collect_tuples(posting_facts),
    )

    added = lake.silver(JOB_INDUSTRIES).filter("job_id = 4"), posting_facts
    industry_facts = lake.gold("fact_job_industries").filter(
        "job_id IN (3, 4) OR job_id % 50 = 7 OR job_id IS NULL"
    )
    assert_same_rows(
        record_shuffle_size(
            recompute_affected_facts(lake, "fact_job_industries", *added)
        ),
        collect_tuples(industry_facts),
    )
    assert 0 < max(shuffle_sizes) < 200


@pytest.mark.parametrize("words, most_shuffled", [(1 << 19, 200), (1, 2001)])
def test_read_after_upsert_shuffles_only_possibly_updated_rows(
    spark, tmp_path, as_if_large, monkeypatch, words, most_shuffled
):
    monkeypatch.setattr("hirelake.operators.lookups._SIEVE_WORDS", words, raising=False)
    table = KeyedTable(spark, str(tmp_path / "facts"), ["job_id"])
    schema = "job_id STRING, state STRING"
    initial = dict.fromkeys([None, *map(str, range(2000))], "old")
    updates = dict.fromkeys([None, *map(str, range(0, 2100, 30))], "new")
    table.replace(make_df(spark, list(initial.items()), schema))
    table.upsert(make_df(spark, list(updates.items()), schema))

    assert_same_rows(table.read(), list((initial | updates).items()))
    assert 0 < count_max_shuffle_rows(table.read()) <= most_shuffled
