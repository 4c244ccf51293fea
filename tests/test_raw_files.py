"""Loading raw workbooks and exports held in tables (all names, dates and figures are made up for the tests)."""

import base64
import datetime as dt
import io
import zipfile
from decimal import Decimal

from staffline.operators.ranking import exact_medians
from staffline.plans.billing import bill_export_files
from staffline.plans.workforce import REQUIRED_RAW_HEADERS, delete_roster_snapshot, load_roster_workbooks
from staffline.sources.exports import billing_columns, read_export_csv
from staffline.workspace import run_database

MONDAY, NEXT_MONDAY = dt.date(2024, 1, 15), dt.date(2024, 1, 22)
MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
STYLES = (f'<styleSheet {MAIN}><numFmts><numFmt numFmtId="170" formatCode="yyyy\\-mm\\-dd"/></numFmts>'
          '<cellXfs><xf/><xf numFmtId="14"/><xf numFmtId="170"/></cellXfs></styleSheet>')


def workbook(rows, headers=REQUIRED_RAW_HEADERS) -> str:
    """A workbook in base64; a cell is text, a number, or (number, style)."""
    def cell(v, ref):
        if isinstance(v, str):
            return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>'
        number, style = v if isinstance(v, tuple) else (v, 0)
        return "" if number is None else f'<c r="{ref}" s="{style}"><v>{number}</v></c>'

    lines = "".join(f'<row r="{i}">' + "".join(cell(v, f"{chr(65 + j)}{i}") for j, v in enumerate(row)) + "</row>"
                    for i, row in enumerate([headers, *rows], 1))
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/styles.xml", STYLES)
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {MAIN}><sheetData>{lines}</sheetData></worksheet>")
    return base64.b64encode(out.getvalue()).decode()


WORKERS = [
    ["1", "A", (45000, 1), "Active ", 123, "01200", "E1"],     # date format, number as department
    ["2", "B", (45000, 2), "Active", "000123", "01200", "E2"],  # custom date format
    ["3", "C", 45000, "Active", "000123", "01200", "E3"],       # a plain number is no date
    ["4", "D", "1/10/2024", "Active", "000123", "01100", "E4"],  # internal
    [" ", "E", "1/10/2024", "Active", "000123", "01200", "E5"],  # blank file number
]


def test_workbooks_load_once_and_bad_files_are_set_aside(spark):
    good = workbook(WORKERS)
    files = spark.createDataFrame([
        ("a.xlsx", MONDAY, good), ("b.xlsx", MONDAY, workbook([["9", "Z", (45000, 1), "Active", "000123", "01200", "E9"]])),
        ("cut.xlsx", MONDAY, good[:400]), ("tuesday.xlsx", dt.date(2024, 1, 16), good),
        ("narrow.xlsx", NEXT_MONDAY, workbook([], REQUIRED_RAW_HEADERS[:-1])),
    ], "file_name string, snapshot_date date, content string")
    db = run_database(spark, "test_workbooks")
    want = [(MONDAY, dt.date(2024, 1, 8), "000123", 3)]
    assert [tuple(r) for r in load_roster_workbooks(spark, files, db).collect()] == want
    reasons = {r.source_file: r.problem for r in spark.table(f"{db}.rejected_workbooks").collect()}
    assert set(reasons) == {"cut.xlsx", "tuesday.xlsx", "narrow.xlsx"}
    assert reasons["narrow.xlsx"] == "missing headers: Associate ID"

    changed = files.filter("file_name = 'a.xlsx'")
    assert [tuple(r) for r in load_roster_workbooks(spark, changed, db).collect()] == want  # loaded before
    assert load_roster_workbooks(spark, changed, db, force=True).first().active_count == 2
    spark.sql(f"ALTER TABLE {db}.active_headcount DROP PARTITION (snapshot_date = '{MONDAY}')")
    assert load_roster_workbooks(spark, changed, db).first().active_count == 2  # the stopped load gets its headcount

    lost = {r.layer: r.rows_deleted for r in delete_roster_snapshot(spark, db, MONDAY).collect()}
    assert lost == {"bronze": 5, "silver": 1}
    assert [r.rows_deleted for r in delete_roster_snapshot(spark, db, MONDAY).collect()] == [0, 0]


HEADER = '"Time Entry ID","Username","Start Text","Time Tracked Text","Task Name","Custom Task ID","CATEGORY"'
OTHER_ORDER = "CATEGORY,Time Entry ID,Username,Start Text,Time Tracked Text,Extra,Task Name,Custom Task ID"


def test_raw_exports_bill_each_entry_once(spark, scratch):
    files = spark.createDataFrame([
        ("1.csv", f'\ufeff{HEADER}\r\n"1","M1","09/04/2025, 9:00 AM","1:30","A, ""b""\nc",,"BILLABLE - NORTH"\r\n'
                  '"2","M1","9/5/2025, 9:00 AM","2",,"T-2","Other"\r\n'),
        ("2.csv", f'{OTHER_ORDER}\nBILLABLE - PINE,3,M2,"09/06/2025, 9 AM",0:20,x,T,\nBILLABLE - NORTH,1,M1,"09/04/2025, 9 AM",2:00,x,T,\n'),
        ("3.csv", f'{HEADER}\n"1","M1","soon","9:00","T",,"BILLABLE - NORTH"\n'),
        ("4.csv", '"Time Entry ID"\n"1"\n'),
        ("5.csv", None),
    ], "file_name string, content string")
    rows = {r.time_entry_id: r for r in bill_export_files(files, f"{scratch}/out").collect()}
    assert set(rows) == {"1", "2", "3"}
    assert (rows["1"].file_name, rows["1"].Client, rows["1"].Amount) == ("2.csv", "NORTH", Decimal("350.00"))
    assert (rows["2"].Client, rows["2"].Task, rows["2"].Billable_Hours, rows["2"].Amount) == ("Other", None, 2.0, None)
    assert rows["3"].Amount == Decimal("37.12")  # 0.33 x 112.50 = 37.125 goes to the even cent
    rejected = {r.file_name: r.reason for r in spark.read.parquet(f"{scratch}/out/rejected").collect()}
    assert set(rejected) == {"3.csv", "4.csv", "5.csv"} and rejected["3.csv"] == "no start date in line 1"


def test_export_file_has_billing_columns(spark, scratch):
    with open(f"{scratch}/export.csv", "w", encoding="utf-8") as f:
        f.write(f'{OTHER_ORDER}\nBILLABLE - PINE,3,M2,"09/06/2025, 9 AM",0:20,x,T,\n')
    row = billing_columns(read_export_csv(spark, f"{scratch}/export.csv")).first()
    assert (row.time_entry_id, row.category, row.start_text, row.custom_task_id) == ("3", "BILLABLE - PINE", "09/06/2025, 9 AM", None)


def test_exact_medians(spark):
    groups = {"odd": [5, -7, 5], "even": [1, 2, 30, 40], "same": [3, 3, 3, 3], "one": [-1], "far": [0, 1000], None: [2, 4]}
    df = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in vs] + [("one", None)], "k string, v long")
    want = {"odd": 5, "even": 16, "same": 3, "one": -1, "far": 500, None: 3}
    for width in (1, 10, 5000):
        assert {r.k: r.median for r in exact_medians(df, ["k"], "v", width).collect()} == want
