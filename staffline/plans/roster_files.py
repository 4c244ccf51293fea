"""Taking in mailed roster workbooks, ``.xls`` and ``.xlsx`` alike, each file once.

Workbooks arrive in a table (file name, week, content) or are dropped into a folder. Their rows are
appended to one typed history table; files that can't be used are set aside with the reason. Which files
were taken in is read from those two tables themselves, so a run repeated after a stop, or a second one
over the same files, adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staffline.functions.dates import is_monday
from staffline.plans.workforce import RAW_HEADER_TO_COLUMN, REQUIRED_RAW_HEADERS, clean_roster, rename_raw_headers
from staffline.sinks.tables import append_rows, table_exists
from staffline.sources.tables import read_table
from staffline.sources.workbooks import decode_workbooks
from staffline.workspace import run_database, spooled

FILE_COLUMNS = ("file_number", "payroll_name", "hire_date", "rehire_date", "termination_date", "position_status", "home_department_code",
                "client_code", "regular_pay_rate", "associate_id", "requisition_id", "applicant_id")


def take_in_workbooks(files: DataFrame, database: str) -> None:
    """Append the rows of new workbooks (file_name, snapshot_date, content) to ``<database>.workbook_history``.

    Files that can't be read, are not dated on a Monday or lack a required header go to ``rejected_files``
    with the reason. One task decodes one file at a time.
    """
    spark = files.sparkSession
    history, rejected = f"{database}.workbook_history", f"{database}.rejected_files"
    for table in (history, rejected):
        if table_exists(spark, table):
            taken = spark.table(table).select("file_name", "snapshot_date").distinct()
            same = taken["file_name"].eqNullSafe(files["file_name"]) & taken["snapshot_date"].eqNullSafe(files["snapshot_date"])
            files = files.join(taken, same, "left_anti")
    dated = files.withColumn("on_monday", F.coalesce(is_monday("snapshot_date"), F.lit(False)))
    misdated = dated.filter("NOT on_monday").select("file_name", "snapshot_date", F.lit("not dated on a Monday").alias("problem"))
    # The week travels inside the decoder's file column, so decoded rows need no join back to their file.
    source = F.to_json(F.struct("file_name", "snapshot_date"))
    books = dated.filter("on_monday").repartition("file_name").select(source.alias("source_file"), "content")
    rows = decode_workbooks(books, list(RAW_HEADER_TO_COLUMN), REQUIRED_RAW_HEADERS)
    rows = spooled(rows.withColumn("f", F.from_json("source_file", "file_name string, snapshot_date date")).select("*", "f.*").drop("f"), "workbooks")

    append_rows(rows.filter("problem IS NOT NULL").select("file_name", "snapshot_date", "problem").unionByName(misdated), rejected)
    raw = rename_raw_headers(rows.filter("problem IS NULL"))
    append_rows(clean_roster(raw, "snapshot_date", keep=("file_name",)), history, ["snapshot_date"])


def stream_workbook_folder(spark: SparkSession, folder: str, database: str, checkpoint: str, files_per_batch: int = 100,
                           until_idle: bool = True) -> StreamingQuery:
    """Take in workbooks as they are dropped into ``folder``; the week is the ``yyyy-MM-dd`` date in a file's name."""
    name = F.element_at(F.split("path", "/"), -1)
    files = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary").option(
        "maxFilesPerTrigger", files_per_batch).load(folder).select(
        name.alias("file_name"), F.try_to_date(F.regexp_extract(name, r"\d{4}-\d{2}-\d{2}", 0), "yyyy-MM-dd").alias("snapshot_date"), "content")
    writer = files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda batch, _: take_in_workbooks(batch, database))
    if not until_idle:
        return writer.start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


# --------------------------------------------------------------------------- jobs over a table folder

def run_load_roster_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in both tables of mailed workbooks into a fresh run database and return the history rows."""
    database = run_database(spark, "roster_files")
    files = read_table(spark, data_dir, "old_workbooks").unionByName(read_table(spark, data_dir, "roster_workbooks"))
    take_in_workbooks(files.withColumn("content", F.try_to_binary("content", F.lit("base64"))), database)
    return spark.table(f"{database}.workbook_history").select("file_name", "snapshot_date", *FILE_COLUMNS)
