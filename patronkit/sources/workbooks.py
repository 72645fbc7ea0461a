"""Read rows from xlsx workbooks. The format is not splittable, so parsing is parallel per file."""

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from itertools import chain, product
from string import ascii_uppercase, digits
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

_ROW_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("sheet_no", pa.int32()),
        ("row_no", pa.int32()),
        ("cells", pa.list_(pa.string())),
        ("error", pa.string()),
        ("file_size", pa.int64()),
    ]
)
_ROWS_PER_BATCH = 10_000

# Exceptions raised by corrupt archives, missing archive members and malformed XML.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def parse_workbooks(files_df: DataFrame, num_columns: int) -> DataFrame:
    """Read the first ``num_columns`` cells of each non-empty row in every sheet as strings.

    Returns ``file_path, sheet_no, row_no, cells``, plus one trailer row per file with its
    ``file_size``. An unreadable file produces only the trailer row, with the reason in ``error``.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        for batch in batches:
            for path, content in zip(
                batch["file_path"].to_pylist(), batch["file_bytes"]
            ):
                rows += _parse_workbook(path, content.as_py(), num_columns)
                if len(rows) >= _ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, _ROW_SCHEMA)
                    rows = []
        yield pa.RecordBatch.from_pylist(rows, _ROW_SCHEMA)

    return files_df.select("file_path", "file_bytes").mapInArrow(
        parse_batches, from_arrow_schema(_ROW_SCHEMA)
    )


def _parse_workbook(path: str, content: bytes, num_columns: int) -> list[dict]:
    trailer_row = {"file_path": path, "file_size": len(content)}
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            sheet_paths, shared_strings = _read_sheet_paths_and_shared_strings(archive)
            rows = [
                {
                    "file_path": path,
                    "sheet_no": sheet_no,
                    "row_no": row_no,
                    "cells": cells,
                }
                for sheet_no, sheet_path in enumerate(sheet_paths, start=1)
                for row_no, cells in _iter_sheet_rows(
                    archive, sheet_path, shared_strings, num_columns
                )
            ]
    except _CORRUPT_FILE_ERRORS as exc:
        return [trailer_row | {"error": f"{type(exc).__name__}: {exc}"}]
    return [*rows, trailer_row]


def _read_sheet_paths_and_shared_strings(
    archive: zipfile.ZipFile,
) -> tuple[list[str], list[str]]:
    """Return the sheets' archive paths, in workbook order, and the shared string table."""
    paths_by_id, shared_strings = {}, []
    for rel in _elements(archive, "xl/_rels/workbook.xml.rels", "Relationship"):
        member = posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"])).lstrip(
            "/"
        )
        paths_by_id[rel.attrib["Id"]] = member
        if rel.attrib["Type"].endswith("/sharedStrings"):
            shared_strings = [
                _extract_rich_text(item) for item in _elements(archive, member, "si")
            ]
    sheet_paths = [
        paths_by_id[value]
        for sheet in _elements(archive, "xl/workbook.xml", "sheet")
        for name, value in sheet.attrib.items()
        if name.endswith("}id")
    ]
    return sheet_paths, shared_strings


def _iter_sheet_rows(
    archive: zipfile.ZipFile,
    sheet_path: str,
    shared_strings: list[str],
    num_columns: int,
) -> Iterator[tuple[int, list[str | None]]]:
    """Yield non-empty rows. A row or cell without a reference takes the next position."""
    column_letters = chain.from_iterable(
        product(ascii_uppercase, repeat=size) for size in (1, 2, 3)
    )
    column_indices = {
        "".join(letters): col_idx
        for col_idx, letters in zip(range(num_columns), column_letters)
    }
    row_no = 0
    for row in _elements(archive, sheet_path, "row"):
        row_no = int(row.get("r", row_no + 1))
        cells: list[str | None] = [None] * num_columns
        col_idx = -1
        for cell in row:
            cell_ref = cell.get("r")
            col_idx = (
                column_indices.get(cell_ref.rstrip(digits), num_columns)
                if cell_ref
                else col_idx + 1
            )
            if col_idx < num_columns:
                cells[col_idx] = _get_cell_text(cell, shared_strings)
        if cells.count(None) < num_columns:
            yield row_no, cells


def _elements(
    archive: zipfile.ZipFile, member: str, tag: str
) -> Iterator[ElementTree.Element]:
    namespaced_suffix = "}" + tag
    with archive.open(member) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(namespaced_suffix) or element.tag == tag:
                yield element
                element.clear()


def _get_cell_text(cell: ElementTree.Element, shared_strings: list[str]) -> str | None:
    cell_type = cell.get("t")
    namespace = cell.tag.removesuffix("c")
    if cell_type == "inlineStr":
        inline_string = cell.find(f"{namespace}is")
        return None if inline_string is None else _extract_rich_text(inline_string)
    value = cell.findtext(f"{namespace}v")
    if not value or cell_type == "e":
        return None
    if cell_type == "b":
        return "TRUE" if value == "1" else "FALSE"
    return shared_strings[int(value)] if cell_type == "s" else value


def _extract_rich_text(element: ElementTree.Element) -> str:
    """Concatenate a string element's plain text and rich text runs, skipping phonetic hints."""
    return "".join(
        _extract_rich_text(child) if child.tag.endswith("}r") else child.text or ""
        for child in element
        if child.tag.endswith(("}t", "}r"))
    )
