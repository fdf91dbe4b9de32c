"""Tests for the CLI, run against the shared test SparkSession."""

import pytest

from hirelake.cli import main
from hirelake.feeds import JOB_INDUSTRIES, JOB_POSTINGS
from hirelake.jobs import JOBS
from tests.comparing import collect_tuples
from tests.exports import deliver, make_posting, write_export


def test_lists_every_job_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(JOBS)


def test_end_to_end_from_staged_files_to_sql_results_and_live_tables(
    spark, tmp_path, capsys
):
    stage = tmp_path / "stage"
    warehouse = str(tmp_path / "from the shell")
    deliver(
        stage,
        "monday",
        JOB_POSTINGS,
        [make_posting(1, title="Glassblower"), make_posting(2, title=" ")],
    )
    main(["refresh", warehouse, "--stage", str(stage), "--strict"])
    main(["sql", warehouse, "SELECT concat(job_title, '/', pay_period) FROM dim_jobs"])
    assert "Glassblower/Not specified" in capsys.readouterr().out

    main(["superseded", warehouse])
    assert capsys.readouterr().out == ""

    deliver(
        stage,
        "tuesday",
        JOB_INDUSTRIES,
        [{"job_id": 1, "industry_id": 4, "note": "seasonal"}],
    )
    deliver(
        stage, "tuesday", JOB_POSTINGS, [("1", "1.0", "A record with too few fields")]
    )
    main(["watch", warehouse, "--stage", str(stage), "--live"])
    main(["compact", warehouse, "bronze.job_postings"])
    main(
        [
            "sql",
            warehouse,
            "SELECT rejected_text FROM from_the_shell_audit.rejected_records",
        ]
    )
    assert "too few fields" in capsys.readouterr().out
    assert collect_tuples(
        spark.sql("SELECT data:note::STRING FROM from_the_shell_bronze.job_industries")
    ) == [("seasonal",)]
    assert collect_tuples(
        spark.table("from_the_shell_live.posting_industry_links")
    ) == [(1, 4, "Glassblower", None, None)]

    main(["withdraw", warehouse, "monday/job_postings.csv"])
    assert spark.table("from_the_shell_gold.dim_jobs").isEmpty()


def test_run_accepts_job_options_and_does_not_overwrite_output(spark, tmp_path):
    job_industries = [{"job_id": job_id, "industry_id": 4} for job_id in (1, 1, 2)]
    export = write_export(
        tmp_path,
        job_postings=[make_posting(1, title=' "Chef" '), make_posting(2)],
        job_industries=job_industries,
    )
    command = [
        "run",
        "top_titles",
        export,
        "limit=1",
        "--output",
        str(tmp_path / "out"),
        "--format",
        "csv",
    ]
    main(command)
    with pytest.raises(Exception, match="already exists"):
        main(command)
    assert collect_tuples(
        spark.read.csv(str(tmp_path / "out"), header=True, escape='"')
    ) == [("4", ' "Chef" ', "2")]


@pytest.mark.parametrize(
    "option, complaint", [("size=3", "it has: limit"), ("limit=few", "not a valid int")]
)
def test_invalid_option_exits_with_error_message(option, complaint):
    with pytest.raises(SystemExit, match=complaint):
        main(["run", "top_titles", "anywhere", option])
