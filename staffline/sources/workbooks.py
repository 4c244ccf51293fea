"""Roster workbooks (``.xlsx`` and ``.xls``) decoded on the executors.

Spark has no spreadsheet source, so a folder of workbooks is listed with the
``binaryFile`` source and each file is decoded inside ``mapInPandas`` with the standard
library (``zipfile`` + ``xml.etree``). Every cell comes back as text, which keeps leading
zeros in file numbers and codes; the cleaning job types the columns afterwards.
Parallelism is one task per workbook.
"""

from __future__ import annotations

import io
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from datetime import date, timedelta
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from staffline.sources.old_workbooks import MAGIC, decode_xls, shortest

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")
# Built-in number formats that show a date, and the parts of a format that are not codes.
_DATE_FORMATS = ("14", "15", "16", "17", "22")
_FORMAT_TEXT = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.')
_UNREADABLE = (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, LookupError, ValueError, EOFError, NotImplementedError,
               struct.error, OverflowError, TypeError)


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        root = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
    except KeyError:
        return []
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    try:
        book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
        rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        first = book.find("m:sheets/m:sheet", _NS)
        rid = first.attrib[_REL_NS]
        for rel in rels:
            if rel.attrib.get("Id") == rid:
                target = rel.attrib["Target"].lstrip("/")
                return target if target.startswith("xl/") else f"xl/{target}"
    except (KeyError, AttributeError):
        pass
    return "xl/worksheets/sheet1.xml"


def _date_styles(zf: zipfile.ZipFile) -> list[bool]:
    """For each cell style, whether it shows numbers as dates: a built-in date format or one with days or years."""
    try:
        root = ElementTree.fromstring(zf.read("xl/styles.xml"))
    except KeyError:
        return []
    shown = {f.attrib["numFmtId"]: _FORMAT_TEXT.sub("", f.attrib["formatCode"]).lower() for f in root.findall("m:numFmts/m:numFmt", _NS)}
    ids = [xf.attrib.get("numFmtId", "0") for xf in root.findall("m:cellXfs/m:xf", _NS)]
    return [i in _DATE_FORMATS or any(c in shown.get(i, "") for c in "dy") for i in ids]


def _number_text(number: str | None, style: int, date_styles: list[bool]) -> str | None:
    """A date-formatted number as an ISO date, any other as its shortest decimal text."""
    if style < len(date_styles) and date_styles[style]:
        return excel_serial_to_iso(number)
    return shortest(float(number)) if number and not number.isdigit() else number


def decode_xlsx(content: bytes) -> list[list[str | None]]:
    """Rows of the first sheet as text, with empty cells as None (sparse cells are filled).

    Numbers formatted as dates come out as ``yyyy-MM-dd``.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        strings, date_styles = _shared_strings(zf), _date_styles(zf)
        sheet = ElementTree.fromstring(zf.read(_first_sheet_path(zf)))
    rows: list[list[str | None]] = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        values: dict[int, str | None] = {}
        for cell in row.findall("m:c", _NS):
            ref = _CELL_REF.match(cell.attrib.get("r", ""))
            idx = _column_index(ref.group(1)) if ref else len(values)
            kind = cell.attrib.get("t")
            v = cell.find("m:v", _NS)
            if kind == "s" and v is not None:
                text = strings[int(v.text)]
            elif kind == "inlineStr":
                text = "".join(t.text or "" for t in cell.iter(f"{{{_NS['m']}}}t"))
            elif kind in (None, "n"):
                text = _number_text(v.text if v is not None else None, int(cell.attrib.get("s", 0)), date_styles)
            else:
                text = v.text if v is not None else None
            values[idx] = text
        width = max(values) + 1 if values else 0
        rows.append([values.get(i) for i in range(width)])
    return rows


def decode_workbook(content: bytes) -> list[list[str | None]]:
    """Rows of the first sheet of either format, told apart by how the file starts."""
    if content.startswith(MAGIC):
        return decode_xls(content)
    if not content.startswith(b"PK"):
        raise ValueError("not a workbook")
    return decode_xlsx(content)


def excel_serial_to_iso(serial: str) -> str | None:
    """Spreadsheet day serial (1900 system) to ``yyyy-MM-dd``; helper for date-styled cells."""
    try:
        days = float(serial)
        return (date(1899, 12, 30) + timedelta(days=int(days))).isoformat()
    except (TypeError, ValueError, OverflowError):
        return None


def _dedupe_headers(headers: Sequence[str | None]) -> list[str]:
    seen: dict[str, int] = {}
    out = []
    for i, h in enumerate(headers):
        name = (h or f"_c{i}").strip()
        if name in seen:
            seen[name] += 1
            name = f"{name}.{seen[name]}"
        else:
            seen[name] = 0
        out.append(name)
    return out


def _picked(rows: list[list[str | None]], headers: Sequence[str]) -> pd.DataFrame:
    """The columns under the named headers, in that order; missing ones are None."""
    names = _dedupe_headers(rows[0])
    at = [names.index(h) if h in names else len(names) for h in headers]
    return pd.DataFrame([[r[i] if i < len(r) else None for i in at] for r in rows[1:]], columns=list(headers), dtype=object)


def decode_workbooks(files: DataFrame, headers: Sequence[str], required: Sequence[str] = ()) -> DataFrame:
    """Non-empty rows of workbooks held in a table or stream of (source_file, content), with blank cells as NULL.

    A workbook that can't be read or lacks a ``required`` header gives one row with only ``source_file``
    and the reason in ``problem``, which is NULL on all other rows.
    """
    headers = list(headers)
    schema = StructType([StructField(h, StringType()) for h in [*headers, "source_file", "problem"]])

    def rejected(path: str, problem: str) -> pd.DataFrame:
        return pd.DataFrame([[None] * len(headers) + [path, problem]], columns=schema.names, dtype=object)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["source_file"], batch["content"]):
                try:
                    rows = decode_workbook(content or b"")
                except _UNREADABLE as error:
                    yield rejected(path, f"unreadable: {error}")
                    continue
                names = _dedupe_headers(rows[0]) if rows else []
                missing = [h for h in required if h not in names]
                if missing:
                    yield rejected(path, f"missing headers: {', '.join(missing)}")
                elif rows:
                    filled = [r for r in rows[1:] if any(v and v.strip() for v in r)]
                    cells = _picked([rows[0], *filled], headers)
                    yield cells.where(cells.map(lambda v: bool(v and v.strip())), None).assign(source_file=path, problem=None)

    return files.select("source_file", "content").mapInPandas(decode, schema)


def read_workbooks(spark: SparkSession, folder: str, headers: Sequence[str]) -> DataFrame:
    """Read every workbook in ``folder``; keep the named headers (missing ones become NULL).

    A repeated header gets a ``.1`` suffix, as spreadsheet readers do, so a second
    ``Previous Termination Date`` column can be dropped by name. The result has one text
    column per requested header plus ``source_file``.
    """
    files = spark.read.format("binaryFile").load(folder)
    headers = list(headers)
    schema = StructType([StructField(h, StringType()) for h in headers] + [StructField("source_file", StringType())])

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = decode_workbook(bytes(content))
                if rows:
                    yield _picked(rows, headers).assign(source_file=path)

    return files.select("path", "content").mapInPandas(decode, schema)


def workbook_headers(spark: SparkSession, folder: str) -> DataFrame:
    """(source_file, header) pairs of every workbook, for checking required headers per file."""
    files = spark.read.format("binaryFile").load(folder)
    schema = StructType([StructField("source_file", StringType()), StructField("header", StringType())])

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = decode_workbook(bytes(content))
                names = _dedupe_headers(rows[0]) if rows else []
                yield pd.DataFrame({"source_file": [path] * len(names), "header": names})

    return files.select("path", "content").mapInPandas(decode, schema)
