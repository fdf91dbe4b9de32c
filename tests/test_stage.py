"""Listing and parsing staged files. All test data is synthetic, including the corrupted files."""

import json
import random
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hirelake.feeds import BENEFITS, COMPANIES, Feed
from hirelake.layers import silver
from hirelake.plans.load import load_stage
from hirelake.sources.cutting import LARGE_FILE_SETTING, split_json_files
from hirelake.sources.replay import staging_folder
from hirelake.sources.stage import BROKEN_FILE, list_files, read_files
from hirelake.streaming.bronze import start_bronze_load
from hirelake.streaming.common import await_all
from hirelake.warehouse import Warehouse
from tests.comparing import assert_same_rows, collect_tuples
from tests.exports import file_text, stage_file, write_export

# Case name -> (file content, expected loaded records, expected number of rejected records).
CSV_CASES = {
    "plain": ("any,header\n1,0,Gym\n1,0,Gym", [("1", "0", "Gym")] * 2, 0),
    "quoted": (
        'h\n"a,b","say ""hi""","x\ny\r\nz"\n',
        [("a,b", 'say "hi"', "x\ny\r\nz")],
        0,
    ),
    "backslashes": ('h\na\\,"b\\",\\N\n', [("a\\", "b\\", "\\N")], 0),
    "empty fields": (
        'h\n,"",\r\n , é ,""\r\n',
        [(None, None, None), (" ", " é ", None)],
        0,
    ),
    "mixed line ends": (
        'h\r\n1,2,"3"\r\n\r\n\n#4,5,6\n',
        [("1", "2", "3"), ("#4", "5", "6")],
        0,
    ),
    "late header": ("\n\r\n\n\na,b,c\na,b,c\n", [("a", "b", "c")], 0),
    "header on two lines": ('"a\nb",c,d\n1,2,3\n', [("1", "2", "3")], 0),
    "wrong widths": ('h\n1,2\n1,2,3,\n1,2,3\n \n""\n', [("1", "2", "3")], 4),
    "stray quotes": (
        'h\n1,2",3\n4,5,6\n7,8" pin,9\n',
        [("1", '2"', "3"), ("4", "5", "6"), ("7", '8" pin', "9")],
        0,
    ),
    "byte order mark": ("h\n\ufeff1,2,3\n", [("\ufeff1", "2", "3")], 0),
    "header only": ("job_id,inferred,type\n", [], 0),
    "no bytes": ("", [], 0),
}

JSON_ELEMENTS = [
    {"a": 'x",\\'},
    {"a": [1, {"b": "]},["}], "é": None},
    {},
    {"a": "\\\\\\\\\\"},
    {"a": 'x",\\'},
]
MALFORMED_JSON_CASES = {
    "cut short": '[{"a": 1}, {"a": 2}, {"a"',
    "trailing text": '[{"a": 1}, {"a": 2}] and more',
    "two arrays": '[{"a": 1}, {"a": 2}] [{"a": 3}]',
    "two arrays and a comma": '[{"a": 1}, {"a": 2}], [{"a": 3}]',
    "last comma": '[{"a": 1}, {"a": 2},     ]',
    "double comma": '[{"a": 1},    ,     {"a": 2}]',
    "bad element": '[{"a": 1}, {"a": NaN}, {"a": 2}]',
    "single quotes": "[{'a': 1}, {'a': 2}]",
    "only spaces": " " * 20,
}


@pytest.fixture(params=["whole", "cut"])
def read(request, spark, tmp_path, set_conf):
    """Return a reader for a folder -> content mapping that parses files either whole or split as large files."""
    if request.param == "cut":
        set_conf(LARGE_FILE_SETTING, 16)

    def stage_and_read(feed: Feed, text_by_folder: dict[str, str]):
        records = read_files(
            spark, str(tmp_path), feed, stage_files(tmp_path, feed, text_by_folder)
        )
        return records.withColumn("file_path", F.substring_index("file_path", "/", 1))

    return stage_and_read


def stage_files(
    stage: Path, feed: Feed, text_by_folder: dict[str, str]
) -> dict[str, int]:
    for folder, text in text_by_folder.items():
        stage_file(stage, f"{folder}/{feed.file_name}", text)
    return {
        f"{folder}/{feed.file_name}": len(text.encode())
        for folder, text in text_by_folder.items()
    }


def test_csv_records(read):
    records = collect_tuples(
        read(BENEFITS, {name: text for name, (text, _, _) in CSV_CASES.items()})
    )
    expected_rows = [
        (name, *row) for name, (_, rows, _) in CSV_CASES.items() for row in rows
    ]
    expected_rejects = [
        name for name, (_, _, count) in CSV_CASES.items() for _ in range(count)
    ]
    assert_same_rows(
        [record[:-1] for record in records if record[-1] is None], expected_rows
    )
    assert (
        sorted(record[0] for record in records if record[-1] is not None)
        == expected_rejects
    )


def test_json_file_loads_all_elements_or_none(read):
    valid = {
        "compact": json.dumps(JSON_ELEMENTS),
        "indented": f"\n {json.dumps(JSON_ELEMENTS, indent=1, ensure_ascii=False)}\n",
    }
    empty = {"no bytes": "", "no elements": f"[{' ' * 20}]"}
    records = read(COMPANIES, valid | empty | MALFORMED_JSON_CASES)
    records = collect_tuples(
        records.select("file_path", F.to_json("data"), "rejected_text")
    )
    loaded = [
        (name, json.loads(data)) for name, data, rejected in records if rejected is None
    ]
    assert_same_rows(
        loaded, [(name, element) for name in valid for element in JSON_ELEMENTS]
    )
    assert sorted(
        name for name, _, rejected in records if rejected is not None
    ) == sorted(MALFORMED_JSON_CASES)


def test_json_number_literals_are_preserved(read):
    text = '[{"company_id": 9.007199254740993e15, "company_size": 2.50, "name": "a: 1.50"}, {"company_size": 1e400}]'
    raw_df = read(COMPANIES, {"odd": text})
    companies = silver.clean_feed(COMPANIES, raw_df).select(
        "company_id", "company_name"
    )
    assert_same_rows(companies, [(2**53 + 1, "a: 1.50"), (None, None)])
    assert_same_rows(
        silver.rejected_cells(COMPANIES, raw_df).select("raw_value"),
        [("2.50",), ("1e400",)],
    )


def test_large_json_file_is_split_across_tasks_without_data_loss(
    spark, tmp_path, set_conf
):
    set_conf(LARGE_FILE_SETTING, 4000)
    rng = random.Random(1)

    def make_random_value() -> str:
        return "".join(
            rng.choices('ab é🚀,"\n\\[]{}', k=rng.choice([1, 5, 20, 20, 20, 900]))
        )

    rows = [
        dict(
            zip(
                BENEFITS.columns,
                (make_random_value(), make_random_value(), make_random_value()),
            )
        )
        for _ in range(100)
    ]
    file_sizes = stage_files(tmp_path, COMPANIES, {"big": file_text(COMPANIES, rows)})

    records = read_files(spark, str(tmp_path), COMPANIES, file_sizes)
    loaded = [
        json.loads(text)
        for (text,) in collect_tuples(records.select(F.to_json("data")))
    ]
    assert sorted(sorted(row.items()) for row in loaded) == sorted(
        sorted(row.items()) for row in rows
    )

    chunks, unsplit_files = split_json_files(spark, str(tmp_path), file_sizes)
    partition_sizes = collect_tuples(
        chunks.groupBy(F.spark_partition_id()).agg(F.sum(F.octet_length("text")))
    )
    assert (
        not unsplit_files
        and max(size for _, size in partition_sizes) < sum(file_sizes.values()) / 3
    )


def test_small_large_and_streamed_files_produce_same_rows_and_rejects(
    spark, tmp_path, set_conf
):
    def collect_bronze_rows(warehouse: Warehouse) -> list[tuple]:
        benefits = warehouse.bronze(BENEFITS)
        companies = warehouse.bronze(COMPANIES)
        elements = companies.rows().select("file_path", F.to_json("data"))
        dfs = (
            benefits.rows(),
            elements,
            benefits.rejects(),
            companies.rejects(),
            benefits.files(),
            companies.files(),
        )
        return [row for df in dfs for row in collect_tuples(df)]

    stage_files(
        tmp_path,
        BENEFITS,
        {name: text for name, (text, _, _) in CSV_CASES.items()}
        | {"cr": 'h\n1,2,"A\r"\n'},
    )
    stage_files(
        tmp_path,
        COMPANIES,
        MALFORMED_JSON_CASES
        | {"valid": json.dumps(JSON_ELEMENTS), "_hidden": json.dumps(JSON_ELEMENTS)},
    )
    small, large, streamed = (Warehouse(spark) for _ in range(3))
    load_stage(small, str(tmp_path))
    set_conf(LARGE_FILE_SETTING, 16)
    load_stage(large, str(tmp_path))
    await_all(*start_bronze_load(streamed, str(tmp_path)))

    assert ("cut short/companies.json", BROKEN_FILE) in (
        expected := collect_bronze_rows(small)
    )
    assert_same_rows(collect_bronze_rows(large), expected)
    assert_same_rows(collect_bronze_rows(streamed), expected)


def test_lists_all_files_recursively(spark, tmp_path):
    targets = {
        "benefits.csv": "benefits",
        "_hidden/.deep/companies.json": "companies",
        "10:30/Benefits.csv": None,
        "a/benefits.csv.bak": None,
        "a/_SUCCESS": None,
        "/".join("d" * 30) + "/job_skills.csv": "job_skills",
        **{f"wide/{number}/benefits.csv": "benefits" for number in range(40)},
    }
    for path in targets:
        stage_file(
            tmp_path, path, "é" if targets[path] else "", "2024-07-04T08:00:00.250"
        )
    arrival_time = datetime(2024, 7, 4, 8, 0, 0, 250_000)
    expected = [
        (path, 2 if target else 0, arrival_time, target)
        for path, target in targets.items()
    ]
    assert_same_rows(list_files(spark, str(tmp_path)), expected)


def test_staging_rejects_path_traversal_in_archived_paths(spark, tmp_path):
    export = write_export(
        tmp_path, [("../outside/benefits.csv", datetime(2024, 7, 1), "")]
    )
    with pytest.raises(Exception, match="leads out of the staging folder"):
        staging_folder(spark, export)
