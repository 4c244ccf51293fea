"""File streams: a folder that new files are dropped into."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def file_stream(spark: SparkSession, folder: str, schema: StructType | str, fmt: str = "parquet",
                files_per_batch: int = 1) -> DataFrame:
    """Stream the files of ``folder`` oldest first, ``files_per_batch`` files per micro-batch.

    The schema is declared, as streaming file sources require. CSV exports are read as
    all-text with doubled-quote escaping, like the batch reader.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"').option("multiLine", True)
    return reader.format(fmt).load(folder)
