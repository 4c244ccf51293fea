"""Time-tracking exports and typed seed files.

Exports are CSV files with a header, quoted fields with doubled quotes, and sometimes
line breaks inside task names. Every column is read as text; the cleaning job types them.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Header of an export -> the column that billing reads.
EXPORT_HEADERS: dict[str, str] = {
    "Time Entry ID": "time_entry_id",
    "Username": "username",
    "Start Text": "start_text",
    "Time Tracked Text": "time_tracked_text",
    "Task Name": "task_name",
    "Custom Task ID": "custom_task_id",
    "CATEGORY": "category",
}
LINES = 20_000  # lines of an export handed to Spark at a time


def billing_columns(export: DataFrame) -> DataFrame:
    """An export as read from its file, with the headers that billing needs under its column names."""
    return export.select(*[F.col(f"`{header}`").alias(name) for header, name in EXPORT_HEADERS.items()])


def parse_exports(files: DataFrame) -> DataFrame:
    """Entries of exports held in a table of (file_name, content), with each one's ``line`` in its file.

    Columns go by header, in any order, and an empty field is NULL. A file that lacks a header of
    ``EXPORT_HEADERS`` gives one row with the reason in ``problem``, which is NULL on all other rows.
    """
    names = [*EXPORT_HEADERS.values(), "file_name", "problem"]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        csv.field_size_limit(1 << 30)
        for batch in batches:
            for file_name, content in zip(batch["file_name"], batch["content"]):
                rows = csv.reader(io.StringIO((content or "").removeprefix("\ufeff"), newline=""))
                header = next(rows, [])
                missing = [h for h in EXPORT_HEADERS if h not in header]
                if missing:
                    row = [None] * len(EXPORT_HEADERS) + [file_name, f"missing headers: {', '.join(missing)}", 0]
                    yield pd.DataFrame([row], columns=[*names, "line"])
                    continue
                at, out = [header.index(h) for h in EXPORT_HEADERS], []
                for line, row in enumerate(filter(None, rows), 1):
                    out.append([(row[i] or None) if i < len(row) else None for i in at] + [file_name, None, line])
                    if len(out) == LINES:
                        yield pd.DataFrame(out, columns=[*names, "line"])
                        out = []
                if out:
                    yield pd.DataFrame(out, columns=[*names, "line"])

    schema = ", ".join(f"{name} string" for name in names) + ", line long"
    return files.select("file_name", "content").mapInPandas(parse, schema)


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read one export file or folder as all-text columns; an empty field becomes NULL.

    ``escape='"'`` is needed because exports double quotes inside quoted fields; the default
    backslash escape would split such fields.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("multiLine", True)
        .csv(path)
    )


def latest_export_file(df: DataFrame, file_column: str = "export_file") -> str:
    """Name of the export that sorts last by name; raises when there is none.

    Only the single maximum is brought back, so the later filter on it is a literal that
    reaches the scan (and partition pruning when the table is partitioned by export).
    """
    row = df.agg(F.max(file_column).alias("latest")).first()
    if row is None or row["latest"] is None:
        raise FileNotFoundError("no time-tracking export found")
    return row["latest"]


def latest_export_in_folder(spark: SparkSession, folder: str, pattern: str = "*.csv") -> str:
    """Path of the file in ``folder`` whose name sorts last; raises when the folder has none."""
    listing = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select("path")
    row = listing.agg(F.max("path").alias("latest")).first()
    if row is None or row["latest"] is None:
        raise FileNotFoundError(f"no export matching {pattern} in {folder}")
    return row["latest"]


def read_seed_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a seed CSV with declared column types, failing on any row that does not fit."""
    return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)


def read_typed(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet seed with its declared schema; a column of another type fails the read."""
    return spark.read.schema(schema).parquet(path)
