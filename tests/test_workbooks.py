"""Workbook decoding on a small .xlsx the test writes itself (all values invented)."""

import os
import zipfile

import pytest
from pyspark.sql import functions as F

from staffline.plans.workforce import REQUIRED_RAW_HEADERS, clean_roster, rename_raw_headers
from staffline.sources.workbooks import decode_xlsx, excel_serial_to_iso, read_workbooks, workbook_headers

SHEET = """<?xml version="1.0" encoding="UTF-8"?>
<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>
<row r="1">{header}</row>
<row r="2"><c r="A2" t="s"><v>{zero_id}</v></c><c r="B2" t="inlineStr"><is><t>Doe, Jan</t></is></c>
<c r="C2" t="inlineStr"><is><t>2023-01-15</t></is></c><c r="D2" t="inlineStr"><is><t>Active </t></is></c>
<c r="E2"><v>123</v></c><c r="F2" t="inlineStr"><is><t>01200</t></is></c><c r="G2" t="inlineStr"><is><t>EMP001</t></is></c>
<c r="I2" t="inlineStr"><is><t>2022-01-01</t></is></c></row>
</sheetData></worksheet>"""


def write_xlsx(path, headers):
    strings = list(headers) + ["001234"]
    cells = "".join(f'<c r="{chr(65 + i)}1" t="s"><v>{i}</v></c>' for i in range(len(headers)))
    shared = ('<?xml version="1.0" encoding="UTF-8"?><sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
              + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>")
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/sharedStrings.xml", shared)
        z.writestr("xl/worksheets/sheet1.xml", SHEET.format(header=cells, zero_id=len(headers)))


HEADERS = list(REQUIRED_RAW_HEADERS) + ["Previous Termination Date", "Previous Termination Date"]


def test_decode_keeps_leading_zeros(scratch):
    path = os.path.join(scratch, "week.xlsx")
    write_xlsx(path, HEADERS)
    rows = decode_xlsx(open(path, "rb").read())
    assert rows[0][:2] == ["File Number", "Payroll Name"]
    assert rows[1][0] == "001234" and rows[1][4] == "123" and rows[1][7] is None
    assert excel_serial_to_iso("45000") == "2023-03-15"


def test_read_folder_and_clean(spark, scratch):
    write_xlsx(os.path.join(scratch, "week1.xlsx"), HEADERS)
    write_xlsx(os.path.join(scratch, "week2.xlsx"), HEADERS)
    wanted = list(REQUIRED_RAW_HEADERS) + ["Previous Termination Date", "Previous Termination Date.1"]
    raw = read_workbooks(spark, scratch, wanted)
    assert raw.count() == 2
    named = rename_raw_headers(raw).withColumn("workbook_date", F.lit("2024-01-15").cast("date"))
    row = clean_roster(named).first()
    assert (row.file_number, row.home_department_code, row.position_status) == ("001234", "000123", "Active")
    assert row.previous_termination_date is None
    headers = workbook_headers(spark, scratch).collect()
    assert sum(1 for h in headers if h.header == "Previous Termination Date.1") == 2


def test_non_workbook_rejected(spark, scratch):
    with open(os.path.join(scratch, "notes.txt"), "w") as f:
        f.write("not a workbook")
    with pytest.raises(Exception, match="not a workbook"):
        read_workbooks(spark, scratch, ["File Number"]).collect()
