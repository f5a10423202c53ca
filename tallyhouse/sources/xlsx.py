"""Decode ``.xlsx`` workbooks into one row per sheet row, with cell values as strings.

A workbook is a zip of XML parts and is not splittable, so workbooks are distributed across tasks
and each sheet is streamed row by row. The format allows about a million rows per sheet.
"""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from itertools import islice
from xml.etree import ElementTree

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tallyhouse.workspace import ship_library

DECODED_SCHEMA = (
    "workbook string, sheet string, sheet_no int, row_no bigint, cells array<string>"
)

# IDs of Excel's built-in date and time number formats.
DATE_FORMAT_IDS = {*range(14, 23), 45, 46, 47}

# Dates are stored as serial day numbers. This limit keeps them from overflowing the year 9999.
_MAX_SERIAL_DATE = 2_957_000

_ROWS_PER_BATCH = 5_000

# Exceptions raised by corrupt archives, invalid XML and missing or malformed parts.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    EOFError,
    ElementTree.ParseError,
    LookupError,
    ValueError,
)


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Decode files (``file_name``, ``content``) into rows of ``DECODED_SCHEMA`` plus ``error``.

    Dates become ISO strings, empty cells become null, and trailing empty cells are dropped. A
    corrupt workbook or sheet does not fail the job: it emits a final row with its name and ``error``.
    """
    ship_library(files.sparkSession)
    return files.select("file_name", "content").mapInPandas(
        _decode_batches, f"{DECODED_SCHEMA}, error string"
    )


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = (
        row
        for batch in batches
        for file_name, content in zip(batch["file_name"], batch["content"])
        for row in _decode_workbook(file_name, content)
    )
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pd.DataFrame(chunk, dtype=object)


def _decode_workbook(file_name: str, content: bytes | None) -> Iterator[tuple]:
    try:
        workbook = _Workbook(zipfile.ZipFile(io.BytesIO(content or b"")))
    except _CORRUPT_FILE_ERRORS as error:
        yield file_name, None, None, None, None, repr(error)
        return
    for sheet_no, (sheet_name, part_path) in enumerate(workbook.sheets, start=1):
        try:
            yield from (
                (file_name, sheet_name, sheet_no, *row, None)
                for row in workbook.rows(part_path)
            )
        except _CORRUPT_FILE_ERRORS as error:
            yield file_name, sheet_name, sheet_no, None, None, repr(error)


class _Workbook:
    def __init__(self, archive: zipfile.ZipFile):
        self._archive = archive
        part_paths = {
            rel.get("Id"): posixpath.join("/xl", rel.get("Target")).lstrip("/")
            for rel in self._elements("xl/_rels/workbook.xml.rels", "Relationship")
        }
        root = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        self.sheets = [
            (sheet.get("name"), part_paths[rel_id])
            for sheet in root.iterfind("{*}sheets/{*}sheet")
            for attribute, rel_id in sheet.items()
            if attribute.endswith("}id")
        ]
        uses_1904_epoch = any(
            p.get("date1904") in ("1", "true") for p in root.iterfind("{*}workbookPr")
        )
        self._epoch = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )

        self._strings, self._date_styles = [], set()
        if "xl/sharedStrings.xml" in archive.namelist():
            self._strings = list(
                map(_text, self._elements("xl/sharedStrings.xml", "si"))
            )
        if "xl/styles.xml" in archive.namelist():
            self._date_styles = _date_styles(archive.read("xl/styles.xml"))

    def rows(self, part_path: str) -> Iterator[tuple[int, list[str | None]]]:
        row_no = 0
        for row in self._elements(part_path, "row"):
            row_no = int(row.get("r", row_no + 1))
            cells = []
            for cell in row.iterfind("{*}c"):
                cells += [None] * (
                    _parse_column_number(cell.get("r", "")) - len(cells) - 1
                )
                cells.append(self._value(cell))
            while cells and cells[-1] is None:
                cells.pop()
            yield row_no, cells

    def _value(self, cell: ElementTree.Element) -> str | None:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext("{*}v")
        if cell_type == "inlineStr":
            return "".join(map(_text, cell.iterfind("{*}is")))
        if not raw_value or cell_type == "e":
            return None
        if cell_type == "s":
            return self._strings[int(raw_value)]
        if cell_type == "b":
            return "true" if raw_value == "1" else "false"
        if cell_type != "n":
            return raw_value
        if (
            cell.get("s") in self._date_styles
            and 0 <= float(raw_value) < _MAX_SERIAL_DATE
        ):
            timestamp = self._epoch + timedelta(
                seconds=round(float(raw_value) * 86_400)
            )
            return timestamp.isoformat().removesuffix("T00:00:00")
        has_exponent = "e" in raw_value.lower()
        return (
            np.format_float_positional(float(raw_value), trim="-")
            if has_exponent
            else raw_value
        )

    def _elements(self, part_path: str, tag: str) -> Iterator[ElementTree.Element]:
        with self._archive.open(part_path) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag.rpartition("}")[2] == tag:
                    yield element
                    element.clear()


def _text(item: ElementTree.Element) -> str:
    """Extract plain or rich text, unescaping characters XML cannot store, such as ``_x000D_``."""
    text_nodes = [*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t")]
    text = "".join(node.text or "" for node in text_nodes)
    return re.sub(
        "_x((?![dD][89a-fA-F])[0-9a-fA-F]{4})_", lambda m: chr(int(m[1], 16)), text
    )


def _parse_column_number(cell_ref: str) -> int:
    """Return a cell reference's 1-based column number, e.g. 2 for ``B7`` and 27 for ``AA7``."""
    column_no = 0
    for letter in re.match("[A-Z]{0,3}", cell_ref)[0]:
        column_no = column_no * 26 + ord(letter) - ord("A") + 1
    return column_no


def _date_styles(styles_xml: bytes) -> set[str]:
    """Return the indices of the cell styles that format a number as a date."""
    styles = ElementTree.fromstring(styles_xml)
    date_format_ids = {str(format_id) for format_id in DATE_FORMAT_IDS}
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        without_literals = re.sub(
            r'"[^"]*"|\[[^]]*]|\\.', "", custom_format.get("formatCode", "")
        )
        if re.search("[dmyhs]", without_literals.lower()):
            date_format_ids.add(custom_format.get("numFmtId"))
    cell_styles = styles.iterfind("{*}cellXfs/{*}xf")
    return {
        str(index)
        for index, style in enumerate(cell_styles)
        if style.get("numFmtId") in date_format_ids
    }
