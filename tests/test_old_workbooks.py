"""Decoding ``.xls`` files that the test builds itself (all names and figures are made up)."""

import base64
import datetime as dt
import struct

import pytest
from pyspark.sql import functions as F

from staffline.plans.roster_files import stream_workbook_folder, take_in_workbooks
from staffline.plans.workforce import REQUIRED_RAW_HEADERS
from staffline.sources.old_workbooks import MAGIC, decode_xls
from staffline.sources.workbooks import decode_workbook
from staffline.workspace import run_database
from tests.test_raw_files import WORKERS, workbook


def record(kind: int, data: bytes) -> bytes:
    return struct.pack("<HH", kind, len(data)) + data


def old_workbook(rows, cut_text: bool = False) -> bytes:
    """A compound file with one sheet; a cell is text, a number, or (number, style) where styles 1 and 2 show dates."""
    texts = sorted({v for row in rows for v in row if isinstance(v, str)})
    table = b"".join(struct.pack("<HB", len(t), 1) + t.encode("utf-16-le") for t in texts)
    head = struct.pack("<II", len(texts), len(texts))
    if cut_text:  # the last text runs on into a second record, there with one byte a character
        keep = len(table) - 2 * (len(texts[-1]) - 1)
        shared = record(0xFC, head + table[:keep]) + record(0x3C, b"\0" + texts[-1][1:].encode("latin-1"))
    else:
        shared = record(0xFC, head + table)
    custom = "yyyy\\-mm"
    styles = record(0x41E, struct.pack("<HHB", 170, len(custom), 0) + custom.encode()) + b"".join(
        record(0xE0, struct.pack("<HH", 0, f) + bytes(16)) for f in (0, 14, 170))
    start, end = record(0x809, bytes(16)), record(0x0A, b"")

    def cell(r, c, v):
        if isinstance(v, str):
            return record(0xFD, struct.pack("<HHHI", r, c, 0, texts.index(v)))
        number, style = v if isinstance(v, tuple) else (v, 0)
        if number is None:
            return b""
        if number == int(number):  # small whole numbers have a short form
            return record(0x27E, struct.pack("<HHHI", r, c, style, (int(number) << 2 | 2) & 0xFFFFFFFF))
        return record(0x203, struct.pack("<HHHd", r, c, style, number))

    sheet = start + b"".join(cell(r, c, v) for r, row in enumerate(rows) for c, v in enumerate(row)) + end
    name = struct.pack("<BB", 1, 0) + b"A"
    place = len(start + styles + shared + end) + 4 + 6 + len(name)
    stream = start + styles + record(0x85, struct.pack("<IBB", place, 0, 0) + name) + shared + end + sheet
    stream = stream.ljust(-(-max(len(stream), 4096) // 512) * 512, b"\0")
    n = len(stream) // 512
    chain = [0xFFFFFFFD, 0xFFFFFFFE, *range(3, n + 2), 0xFFFFFFFE]
    assert len(chain) <= 128

    def entry(name, kind, first, size):
        label = name.encode("utf-16-le")
        return label.ljust(64, b"\0") + struct.pack("<HB", len(label) + 2, kind) + bytes(49) + struct.pack("<IQ", first, size)

    header = MAGIC + bytes(16) + struct.pack("<HHHHH", 62, 3, 0xFFFE, 9, 6) + bytes(10) + struct.pack(
        "<IIIIIIII", 1, 1, 0, 4096, 0xFFFFFFFE, 0, 0xFFFFFFFE, 0) + struct.pack("<109I", 0, *[0xFFFFFFFF] * 108)
    directory = (entry("Root Entry", 5, 0xFFFFFFFE, 0) + entry("Workbook", 2, 2, len(stream))).ljust(512, b"\0")
    return header + struct.pack("<128I", *chain, *[0xFFFFFFFF] * (128 - len(chain))) + directory + stream


def test_both_formats_give_the_same_cells():
    rows = [list(REQUIRED_RAW_HEADERS), *WORKERS, ["7", "F", (45000.75, 1), 17.5, -3, 0.1, "é"]]
    assert decode_workbook(old_workbook(rows)) == decode_workbook(base64.b64decode(workbook(rows[1:])))


def test_text_may_run_on_into_further_records():
    assert decode_xls(old_workbook([["a", "zebra crossing"]], cut_text=True)) == [["a", "zebra crossing"]]
    with pytest.raises(ValueError, match="cut off"):
        decode_xls(old_workbook([["a"]])[:3000])


def test_each_file_is_taken_in_once(spark, scratch):
    sheet = old_workbook([list(REQUIRED_RAW_HEADERS), *WORKERS])
    monday, db = dt.date(2024, 1, 15), run_database(spark, "test_files")
    files = spark.createDataFrame([("a.xls", monday, sheet), ("b.xls", monday, sheet[:3000]), ("c.xls", dt.date(2024, 1, 16), sheet)],
                                  "file_name string, snapshot_date date, content binary")
    for _ in range(2):
        take_in_workbooks(files, db)
        assert spark.table(f"{db}.workbook_history").count() == len(WORKERS)
        assert {r.file_name: r.problem for r in spark.table(f"{db}.rejected_files").collect()} == {
            "b.xls": "unreadable: file is cut off", "c.xls": "not dated on a Monday"}
    row = spark.table(f"{db}.workbook_history").filter("associate_id = 'E1'").first()
    assert (row.hire_date, row.home_department_code, row.position_status) == (dt.date(2023, 3, 15), "000123", "Active")

    with open(f"{scratch}/roster_2024-01-22.xlsx", "wb") as f:
        f.write(base64.b64decode(workbook(WORKERS[:2])))
    for _ in range(2):
        stream_workbook_folder(spark, scratch, db, f"{scratch}-log")
        assert spark.table(f"{db}.workbook_history").filter(F.col("snapshot_date") == dt.date(2024, 1, 22)).count() == 2
