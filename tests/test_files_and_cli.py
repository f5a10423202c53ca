"""End-to-end tests that run jobs on real files through the CLI."""

import json
import zipfile
from pathlib import Path

import pytest

from tallyhouse.cli import main
from tallyhouse.sinks.runs import get_latest_run_dir
from tallyhouse.sources import files
from tallyhouse.sources.tabular import extract_sheet_rows
from tallyhouse.warehouse.processed import ProcessedArea
from tests.support import read_json_lines, collect_sorted_tuples

SHEET_XML = """<worksheet xmlns="urn:main"><sheetData>
    <row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>
        <c r="C1" t="inlineStr"><is><t>Hired</t></is></c><c r="E1" s="3"/></row>
    <row r="2"><c r="A2" t="str"><f>"A"</f><v>Ann</v></c><c r="B2"><v>1.5E-5</v></c>
        <c r="C2" s="1"><v>45306</v></c></row>
    <row r="4"><c r="B4" s="3"><v>70</v></c><c r="C4" s="2"><v>45306.5</v></c></row>
    <row><c t="b"><v>1</v></c><c t="e"><v>#DIV/0!</v></c></row>
</sheetData></worksheet>"""


def write_workbook(path: Path, sheet_xml: str = SHEET_XML) -> None:
    parts = {
        "xl/workbook.xml": '<workbook xmlns="urn:main" xmlns:r="urn:links">'
        '<sheets><sheet name="Staff" r:id="r1"/><sheet name="Lost" r:id="r2"/></sheets>'
        "</workbook>",
        "xl/_rels/workbook.xml.rels": "<Relationships>"
        '<Relationship Id="r1" Target="/xl/worksheets/s.xml"/>'
        '<Relationship Id="r2" Target="worksheets/absent.xml"/></Relationships>',
        "xl/sharedStrings.xml": "<sst><si><r><t>Full </t></r><r><t>Name</t></r></si>"
        "<si><t>Pay_x0009_</t></si></sst>",
        "xl/styles.xml": '<styleSheet><numFmts><numFmt numFmtId="164" formatCode="d.m.yy h:mm"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0&quot; days&quot;"/></numFmts><cellXfs>'
        + "".join(f'<xf numFmtId="{format_id}"/>' for format_id in (0, 14, 164, 165))
        + "</cellXfs></styleSheet>",
        "xl/worksheets/s.xml": sheet_xml,
    }
    with zipfile.ZipFile(path, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def cli(spark, capsys):
    def run(*args, status: int = 0) -> str:
        assert main([str(arg) for arg in args]) == status
        return capsys.readouterr().out.replace(" ", "")

    return run


def write_export(directory: Path, day: int, amount: int) -> None:
    opportunity = {
        "opportunity_id": "a",
        "amount": amount,
        "created_date": "2024-01-01",
    }
    document = {
        "export_date": f"2024-01-0{day}",
        "data": {"opportunities": [opportunity]},
    }
    (directory / f"day{day}.json").write_text(
        json.dumps(document, indent=2), encoding="utf-8-sig"
    )


def test_line_numbers_are_consecutive_across_input_splits(spark, inbox, configure):
    configure("spark.sql.files.maxPartitionBytes", 300)
    file_names = ["a b+c%41.csv", "d.csv"]
    for name in file_names:
        (inbox / name).write_text(
            "".join(f"{n}\r\n" for n in range(1, 500)), encoding="utf-8-sig"
        )
    expected = [(name, n, str(n)) for name in file_names for n in range(1, 500)]
    assert collect_sorted_tuples(files.read_lines(spark, str(inbox))) == expected
    text_files_df = files.read_text_files(spark, str(inbox))
    assert collect_sorted_tuples(text_files_df, "file_name") == [
        (name,) for name in file_names
    ]


def test_parses_workbooks_and_reports_corrupt_ones(spark, inbox):
    write_workbook(inbox / "good.xlsx")
    # Deliberately corrupt: one is truncated after its first rows, the other is not a ZIP archive.
    write_workbook(inbox / "cut.xlsx", SHEET_XML[:-30])
    (inbox / "text.xlsx").write_text("not a zip")

    rows_df, corrupt_df = extract_sheet_rows(files.read_binary_files(spark, str(inbox)))
    assert collect_sorted_tuples(rows_df, "workbook", "sheet", "row_no", "cells") == [
        ("good.xlsx", "Staff", 1, ["Full Name", "Pay\t", "Hired"]),
        ("good.xlsx", "Staff", 2, ["Ann", "0.000015", "2024-01-15"]),
        ("good.xlsx", "Staff", 4, [None, "70", "2024-01-15T12:00:00"]),
        ("good.xlsx", "Staff", 5, ["true"]),
    ]
    assert collect_sorted_tuples(corrupt_df, "workbook", "sheet") == [
        ("cut.xlsx", "Lost"),
        ("cut.xlsx", "Staff"),
        ("good.xlsx", "Lost"),
        ("text.xlsx", None),
    ]


def test_checks_loads_and_queries_workbook(spark, cli, inbox, tmp_path):
    write_workbook(inbox / "staff.xlsx")
    assert "|warn|" in cli("check", inbox / "staff.xlsx", tmp_path / "report")
    assert "|staff|9|" in cli("workbooks", inbox, tmp_path / "wh")
    assert "|70.0|" in cli("sql", tmp_path / "wh", "SELECT max(pay) FROM sheet_staff")
    (corrupt_sheet,) = read_json_lines(
        get_latest_run_dir(spark, f"{tmp_path}/wh/damaged_workbooks") + "/damaged"
    )
    assert corrupt_sheet["sheet"] == "Lost" and "absent.xml" in corrupt_sheet["error"]

    output_args = "--output-dir", tmp_path / "saved", "--format", "json"
    cli(
        "sql",
        tmp_path / "wh",
        "SELECT explode(sequence(1, 50)) FROM sheet_staff",
        *output_args,
    )
    assert (
        len(read_json_lines(get_latest_run_dir(spark, f"{tmp_path}/saved") + "/result"))
        == 150
    )


def test_quality_check_failure_blocks_workbook_and_batch_loads(
    cli, inbox, tmp_path, configure
):
    configure("spark.tallyhouse.quality.failOnBreach", "true")
    write_workbook(tmp_path / "staff.xlsx")
    cli("workbooks", tmp_path / "staff.xlsx", tmp_path / "wh", status=1)
    write_export(inbox, day=1, amount=10)
    cli("transform", inbox, tmp_path / "processed")
    cli("load", tmp_path / "processed", tmp_path / "wh", status=1)
    assert not list((tmp_path / "wh").rglob("_listings"))


def test_inbox_writes_quality_report_per_file(spark, cli, inbox, tmp_path):
    write_workbook(inbox / "staff.xlsx")
    (inbox / "mixed.csv").write_text(f"a,b\n1,{10**40}\nx,2\n2024-01-01,3\n")
    (inbox / "empty.csv").touch()
    cli("inbox", inbox, tmp_path / "reports")
    report_rows = read_json_lines(
        get_latest_run_dir(spark, f"{tmp_path}/reports") + "/reports"
    )
    reports = {report["file_name"]: report for report in report_rows}
    assert {name for name in reports if reports[name]["load_error"]} == {
        "empty.csv",
        "staff.xlsx/Lost",
    }
    assert reports["staff.xlsx/Staff"]["column_types"]["Hired"] == "date"
    assert reports["mixed.csv"]["issues"][-1]["issue"] == "mixed_types"

    assert "mixes3kinds" in cli("check", inbox / "mixed.csv", tmp_path / "single")
    (single_report,) = read_json_lines(
        get_latest_run_dir(spark, f"{tmp_path}/single") + "/reports"
    )
    assert single_report["numeric_summary"][0]["max_value"] == 1e40


def test_quarantines_hidden_and_empty_files_skipped_by_spark(
    spark, cli, inbox, tmp_path
):
    write_export(inbox, day=1, amount=10)
    (inbox / "e.json").touch()
    (inbox / "_a.json").write_text("{}")
    cli("transform", inbox, tmp_path / "processed")
    quarantined_df = ProcessedArea(
        spark, tmp_path / "processed"
    ).unreadable_files.read()
    assert collect_sorted_tuples(quarantined_df, "file_name", "reason") == [
        ("_a.json", "hidden file name"),
        ("e.json", "empty file"),
    ]


def test_uploaded_workbooks_are_parsed_or_reported_as_corrupt(spark, sample_dir):
    uploads_df = spark.read.parquet(f"{sample_dir}/workbook_files.parquet")
    rows_df, corrupt_df = extract_sheet_rows(uploads_df)
    workbook_names_df = (
        rows_df.select("workbook").union(corrupt_df.select("workbook")).distinct()
    )
    assert (
        workbook_names_df.count()
        >= 0.95 * uploads_df.count()
        > 4 * corrupt_df.count()
        > 0
    )
    assert rows_df.filter(
        "size(cells) > 0 AND try_element_at(cells, -1) IS NULL"
    ).isEmpty()


def test_single_file_transform_and_load_followed_by_nightly_run(cli, inbox, tmp_path):
    staging_dir = tmp_path / "processed"
    warehouse_dir = tmp_path / "warehouse"
    write_export(inbox, day=1, amount=10)
    write_export(inbox, day=2, amount=20)
    assert "day2" not in cli("transform", inbox / "day1.json", staging_dir)
    assert "|opportunities|1|1|" in cli("load", staging_dir, warehouse_dir)
    assert "|opportunities|2|1|20.0|" in cli(
        "nightly", inbox, staging_dir, warehouse_dir
    )
    assert "created_month=2024-01" in cli("unused", warehouse_dir)


def test_ingests_watched_directory(cli, inbox, tmp_path):
    write_export(inbox, day=1, amount=10)
    cli("ingest", inbox, tmp_path / "wh")
    assert "|total_deal_value|10.0|" in cli(
        "analyze", tmp_path / "wh", tmp_path / "reports"
    )


def test_csv_files_are_summarised_and_converted(spark, cli, inbox, tmp_path):
    (inbox / "sales.csv").write_text("category,amount\nBooks,1.50\nBooks,2\n")
    assert "|sales.csv|2|0|3.50|1.75|[Books]|" in cli(
        "sales-csv", inbox, tmp_path / "analysis"
    )
    cli("flat-files", inbox, tmp_path / "out.json")
    assert (
        len(
            read_json_lines(
                get_latest_run_dir(spark, str(tmp_path / "out.json")) + "/records"
            )
        )
        == 2
    )


def test_reports_missing_input(cli, tmp_path, caplog):
    cli("sales-csv", tmp_path / "absent.csv", tmp_path / "out", status=1)
    assert "Input not found" in caplog.text


def test_runs_plan_by_name(spark, cli, odd_dir, tmp_path):
    cli("run", "reorder_split", odd_dir, "--output-dir", tmp_path)
    assert (
        spark.read.parquet(get_latest_run_dir(spark, str(tmp_path)) + "/result").count()
        == 2
    )
