"""Booking corrections of time entries that were already billed.

A later export may hold an entry again with another duration or client. The stream keeps a table with each
entry's latest version. Every micro-batch looks its entries up there, compares their versions in export order,
each with the one before, and books what changed. Two tables come out: the bookings, whose changes add up to an
entry's latest amount, and the latest versions. On request, entries too old to be corrected are closed.

All of this is joins and windows over whole batches: state kept entry by entry costs a call for each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staffline.functions.billing import category_to_client, client_rate, duration_to_hours, entry_amount
from staffline.plans.billing import PRICED_SQL
from staffline.sinks.changelog import append_changes, keep_latest, read_latest, same_keys

VERSION = "export_file string, Client string, Billable_Hours double, Amount decimal(18,2)"
BOOKED = f"time_entry_id string, {VERSION}, previous_client string, previous_amount decimal(18,2), change decimal(18,2)"
LATEST = f"time_entry_id string, {VERSION}, started timestamp"
#: The newest start of work in every micro-batch, from which closed entries are told.
STARTS = "batch long, started timestamp"
ENTRY = ["time_entry_id"]


def _table(spark: SparkSession, folder: str, name: str, schema: str, keys: list[str], **options) -> DataFrame:
    return read_latest(spark, f"{folder}/{name}", spark.createDataFrame([], schema).schema, keys, **options)


def compare_versions(versions: DataFrame, known: DataFrame) -> DataFrame:
    """Every new version with the one before it (``before``), which may be the latest ``known`` of its entry.

    A version from the same export as the latest known, or from an earlier one, is a replay and is skipped.
    """
    fields = ("export_file", "Client", "Billable_Hours", "Amount")
    once = versions.dropDuplicates(["time_entry_id", "export_file"])
    last = known.select("time_entry_id", F.struct(*fields).alias("last"))
    new = once.join(last, same_keys(once, last, ENTRY), "left").drop(last["time_entry_id"]).filter(
        F.col("last").isNull() | (F.col("export_file") > F.col("last.export_file")))
    one_before = F.lag(F.struct(*fields)).over(Window.partitionBy("time_entry_id").orderBy("export_file"))
    return new.withColumn("before", F.coalesce(one_before, "last")).drop("last")


def stream_corrections(entries: DataFrame, folder: str, checkpoint: str, keep_days: int | None = None,
                       until_idle: bool = True) -> DataFrame | StreamingQuery:
    """Book every first or changed version of a stream of export rows, in export order, under ``folder``.

    A restart from ``checkpoint`` books nothing twice: a repeated micro-batch overwrites its own rows and
    compares with what was known before it. Any entry may be corrected at any time unless ``keep_days`` bounds it:
    work that started so many days before the newest is closed, and later exports of it are ignored. As with a
    watermark, the newest start counts from the next batch but one.
    With ``until_idle`` the bookings are returned once all files present are read, else the running query.
    """
    client = category_to_client("category")
    hours = duration_to_hours("time_tracked_text")
    priced = entries.select("time_entry_id", "export_file", client.alias("Client"), hours.alias("Billable_Hours"),
                            F.coalesce(entry_amount(hours, client_rate(client)), F.lit(0)).cast("decimal(18,2)").alias("Amount"),
                            F.timestamp_millis(F.col("start").try_cast("bigint")).alias("started"))

    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        known, versions = _table(spark, folder, "latest", LATEST, ENTRY, upto=epoch - 1, among=batch), batch
        if keep_days is not None:
            newest = _table(spark, folder, "starts", STARTS, ["batch"], upto=epoch - 2).agg(F.max("started")).first()[0]
            append_changes(batch.agg(F.lit(epoch).cast("long").alias("batch"), F.max("started").alias("started")), f"{folder}/starts", epoch)
            if newest is not None:
                is_open = F.col("started").isNull() | (F.col("started") >= F.lit(newest) - F.make_dt_interval(F.lit(keep_days)))
                known, versions = known.filter(is_open), versions.filter(is_open)
        compared = compare_versions(versions, known).persist()
        changed = F.col("before").isNull() | ~F.col("Client").eqNullSafe(F.col("before.Client")) | (
            F.col("Billable_Hours") != F.col("before.Billable_Hours"))
        append_changes(compared.filter(changed).select(
            "time_entry_id", "export_file", "Client", "Billable_Hours", "Amount", F.col("before.Client").alias("previous_client"),
            F.col("before.Amount").alias("previous_amount"),
            (F.col("Amount") - F.coalesce("before.Amount", F.lit(0))).cast("decimal(18,2)").alias("change")), f"{folder}/bookings", epoch)
        latest = compared.groupBy("time_entry_id").agg(F.max(F.struct("export_file", "Client", "Billable_Hours", "Amount", "started")).alias("v"))
        keep_latest(latest.select("time_entry_id", "v.*"), f"{folder}/latest", ENTRY, epoch)
        compared.unpersist()
        batch.unpersist()

    writer = priced.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if not until_idle:
        return writer.start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return read_bookings(entries.sparkSession, folder)


def read_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """All bookings: one row per entry and export that changed it."""
    return _table(spark, folder, "bookings", BOOKED, ["time_entry_id", "export_file"])


def read_latest_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of every entry."""
    return _table(spark, folder, "latest", LATEST, ENTRY).drop("started")


# --------------------------------------------------------------------------- reference SQL (DuckDB)

STREAM_BILLING_CORRECTIONS_SQL = f"""
WITH v AS (
    SELECT time_entry_id, export_file, Client, Billable_Hours, CAST(COALESCE(Amount, 0) AS DECIMAL(18,2)) AS Amount FROM ({PRICED_SQL})),
  p AS (
    SELECT *, LAG(Client) OVER w AS previous_client, LAG(Billable_Hours) OVER w AS h, LAG(Amount) OVER w AS previous_amount,
           LAG(export_file) OVER w IS NULL AS first_one
    FROM v WINDOW w AS (PARTITION BY time_entry_id ORDER BY export_file))
SELECT time_entry_id, export_file, Client, Billable_Hours, Amount, previous_client, previous_amount,
       CAST(Amount - COALESCE(previous_amount, 0) AS DECIMAL(18,2)) AS change
FROM p WHERE first_one OR Client IS DISTINCT FROM previous_client OR Billable_Hours <> h
"""
