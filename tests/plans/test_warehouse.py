"""Tests for workbook loads and database extracts. All workbooks, valid or corrupt, are synthetic."""

import io
import os
import re
import uuid
import zipfile
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from patronkit.plans.warehouse import queries
from patronkit.plans.warehouse.workbook_load import XrefHistory, ingest_drop_folder
from tests.builders import FailingHistory, day, read_pandas_table, table

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
LATEST_DATE = day("2020-01-31")


def workbook(*sheet_data: str) -> bytes:
    """Build an XLSX archive whose worksheet files are numbered in reverse tab order."""
    names = [
        f"sheet{len(sheet_data) - position}" for position in range(len(sheet_data))
    ]
    sheets = "".join(f'<sheet name="{name}" r:id="{name}"/>' for name in names)
    relationships = "".join(
        f'<Relationship Id="{name}" Type="{RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for name, rel_type, target in [
            *((name, "worksheet", f"worksheets/{name}.xml") for name in names),
            ("strings", "sharedStrings", "/xl/sharedStrings.xml"),
        ]
    )
    members = {
        "workbook.xml": f'<workbook {MAIN_XMLNS} xmlns:r="{RELATIONSHIPS_NAMESPACE}">{sheets}</workbook>',
        "_rels/workbook.xml.rels": f"<Relationships>{relationships}</Relationships>",
        "sharedStrings.xml": f"<sst {MAIN_XMLNS}><si><r><t>TRUST</t></r><r><t>EE </t></r></si></sst>",
    } | {
        f"worksheets/{name}.xml": f"<worksheet {MAIN_XMLNS}><sheetData>{rows}</sheetData></worksheet>"
        for name, rows in zip(names, sheet_data)
    }
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for name, xml in members.items():
            archive.writestr(f"xl/{name}", xml)
    return content.getvalue()


def row(row_no: int, **cells: object) -> str:
    """Build row XML with numeric and inline string cells; ``...`` refers to the only shared string."""

    def build_cell(address, value):
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{value}</t></is></c>'
        type_attr = ' t="s"' if value is ... else ""
        return f'<c r="{address}"{type_attr}><v>{0 if value is ... else value}</v></c>'

    content = "".join(
        build_cell(f"{letter}{row_no}", value) for letter, value in cells.items()
    )
    return f'<row r="{row_no}">{content}</row>'


TWO_SHEET_WORKBOOK = workbook(
    row(1, A="Title")
    + row(4, A="Header")
    + row(5, A=1, C=43831.5, G=" 007 ", J=..., M="beyond"),
    row(3, A="Title") + row(4, A=2, C="pending", G="N/A") + row(5) + row(9, A=3, G=8),
)


@pytest.fixture
def load(spark, tmp_path):
    """Return a function that ingests the drop folder ``tmp_path/in box`` into an ``XrefHistory``."""
    (tmp_path / "in box" / "archive").mkdir(parents=True)
    extracts = [(day("2019-12-31"), 1), (LATEST_DATE, 2)]
    customers = [
        {"customer_id": 70, "customer_number": 7, "households": extracts},
        {"customer_id": 71, "customer_number": 7, "households": [(LATEST_DATE, 3)]},
        {"customer_id": 80, "customer_number": 8, "households": extracts[:1]},
        {"customer_id": 90, "customer_number": None, "households": extracts},
    ]
    return lambda history: ingest_drop_folder(
        f"{tmp_path}/in box",
        table(spark, "bank_customers", customers),
        table(
            spark,
            "household_snapshots",
            [{"household_id": 1, "snapshot_date": LATEST_DATE}],
        ),
        history,
    )


def test_rows_are_parsed_by_column_position_and_enriched(spark, load, tmp_path):
    for name in ("a b.xlsx", "a.xlsx.log", "archive/old.xlsx"):
        (tmp_path / "in box" / name).write_bytes(TWO_SHEET_WORKBOOK)
    history = XrefHistory.at(spark, f"{tmp_path}/history")
    load(history)

    columns = "sheet_no row_no account_key open_date customer_id household_number relationship"
    assert sorted(history.read().select(*columns.split()).collect()) == [
        (1, 5, 1, day("2020-01-01"), 70, 2, "TRUSTEE "),
        (1, 5, 1, day("2020-01-01"), 71, 3, "TRUSTEE "),
        (2, 4, 2, None, None, None, None),
        (2, 9, 3, None, None, None, None),
    ]
    (entry,) = history.file_log.read().collect()
    assert entry == ("a b.xlsx", 3, None, len(TWO_SHEET_WORKBOOK), 4, 2, 1, 0, 1)


def test_empty_drop_folder_records_no_run(spark, load, tmp_path):
    history = XrefHistory.at(spark, f"{tmp_path}/history")
    load(history)
    assert history.file_log.runs() == []


def test_load_is_idempotent_and_retries_unreadable_files(spark, load, tmp_path, caplog):
    (tmp_path / "in box" / "a.xlsx").write_bytes(TWO_SHEET_WORKBOOK)
    (tmp_path / "in box" / "b.xlsx").write_bytes(TWO_SHEET_WORKBOOK[:-200])
    history = XrefHistory.at(spark, f"{tmp_path}/history")
    with pytest.raises(StreamingQueryException, match="stopped here"):
        load(replace(history, file_log=FailingHistory(**vars(history.file_log))))
    assert history.read().isEmpty()

    load(history)
    assert history.read().count() == 4 and "unreadable workbook b.xlsx" in caplog.text
    (tmp_path / "in box" / "b.xlsx").write_bytes(TWO_SHEET_WORKBOOK)
    load(history)
    load(history)
    assert dict(history.read().groupBy("file_path").count().collect()) == {
        "a.xlsx": 4,
        "b.xlsx": 4,
    }


def test_loaded_file_is_not_reopened(spark, load, tmp_path):
    history = XrefHistory.at(spark, f"{tmp_path}/history")
    (tmp_path / "in box" / "old [1].xlsx").write_bytes(TWO_SHEET_WORKBOOK)
    load(history)
    assert history.loaded_files().collect() == [("old [1].xlsx",)]

    (tmp_path / "in box" / "old [1].xlsx").write_bytes(b"unreadable, if it were opened")
    load(history)
    (tmp_path / "in box" / "new.xlsx").write_bytes(TWO_SHEET_WORKBOOK)
    os.utime(tmp_path / "in box" / "new.xlsx", (1, 1))
    load(history)
    log_df = history.file_log.read().select("file_path", "run_no", "error")
    assert sorted(log_df.collect()) == [
        ("new.xlsx", 3, None),
        ("old [1].xlsx", 1, None),
    ]


def test_failure_after_file_log_write_does_not_duplicate_load(
    spark, load, tmp_path, monkeypatch
):
    def simulate_failure(*_):
        raise OSError("the job stopped here")

    history = XrefHistory.at(spark, f"{tmp_path}/history")
    (tmp_path / "in box" / "a.xlsx").write_bytes(TWO_SHEET_WORKBOOK)
    (tmp_path / "in box" / "b.xlsx").write_bytes(TWO_SHEET_WORKBOOK[:99])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            "patronkit.plans.warehouse.workbook_load.log.info", simulate_failure
        )
        load(history)
    load(history)
    assert history.file_log.runs() == ["1"] and history.read().count() == 4


def test_handles_unusual_file_names_and_empty_workbooks(spark, load, tmp_path, caplog):
    history = XrefHistory.at(spark, f"{tmp_path}/history")
    drop_dir = tmp_path / "in box"
    names = ["100% é+{x}.xlsx", "_draft.xlsx", ".hidden.xlsx"]
    for name in [
        *names,
        "year=2019/old.xlsx",
        "folder.xlsx/in.xlsx",
        "LOUD.XLSX",
        "9:30.xlsx",
    ]:
        (drop_dir / name).parent.mkdir(exist_ok=True)
        (drop_dir / name).write_bytes(TWO_SHEET_WORKBOOK)
    (drop_dir / "empty.xlsx").touch()
    load(history)
    load(history)
    expected = [
        ("empty.xlsx", 1, "unreadable", 0, 0),
        *((n, 1, "loaded", 4, 2) for n in names),
    ]
    assert sorted(history.file_outcomes().collect()) == sorted(expected)
    assert (
        history.file_log.read().count() == 4
        and "9:30.xlsx can't be opened" in caplog.text
    )


def test_loads_all_data_rows_from_sample_workbooks(spark, untidy_dir):
    expected = {}
    for path, content in read_pandas_table(untidy_dir, "xref_workbooks").itertuples(
        index=False
    ):
        if re.fullmatch(r"[^/]*\.xlsx", path) and zipfile.is_zipfile(
            io.BytesIO(content)
        ):
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                xml = "".join(
                    archive.read(name).decode() for name in archive.namelist()
                )
            non_empty_rows = map(int, re.findall(r'<row r="(\d+)"><c ', xml))
            expected[path] = sum(row_no > 3 for row_no in non_empty_rows) - 1

    loaded = queries.xref_workbook_load(spark, untidy_dir).toPandas()
    row_counts = loaded.drop_duplicates(
        ["file_path", "sheet_no", "row_no"]
    ).file_path.value_counts()
    assert row_counts.to_dict() == {
        path: count for path, count in expected.items() if count
    }


def test_approximate_profile_is_exact_for_small_table(spark, untidy_dir):
    xref = read_pandas_table(untidy_dir, "account_xref")
    assert queries.xref_column_profile_approx(spark, untidy_dir).collect() == [
        (name, len(xref), column.isna().sum(), column.nunique(dropna=False))
        for name, column in xref.items()
    ]
