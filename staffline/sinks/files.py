"""File outputs: the accounting CSV and the text report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_csv(df: DataFrame, path: str) -> None:
    """Write a CSV with one header line, quoting with doubled quotes as spreadsheet tools expect.

    The frame is written in its partition order, after the header in a part of its own. So the part files
    of a sorted frame, joined by name, are one valid table in order, and no task holds all rows.
    """
    texts = df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])
    header = df.sparkSession.range(1, numPartitions=1).select(*[F.lit(c).alias(c) for c in df.columns])
    header.union(texts).write.mode("errorifexists").option("header", False).option("escape", '"').csv(path)


def write_report_lines(lines: DataFrame, path: str) -> None:
    """Write a ``(section, position, line)`` table as text, in section and position order."""
    lines.orderBy("section", "position").select("line").write.mode("errorifexists").text(path)


def lines_from(df: DataFrame, section: int, text: F.Column, order: list) -> DataFrame:
    """One report line per row of ``df`` under ``section``, positioned by ``order``.

    Positions come from a distributed sort (range partitions numbered in order), not from a
    global window, so a long section never lands in a single task.
    """
    ordered = df.orderBy(*order)
    return ordered.select(F.lit(section).alias("section"), F.monotonically_increasing_id().alias("position"), text.alias("line"))
