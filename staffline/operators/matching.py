"""Nearest-date matching within a group, in either direction and with no distance limit.

Joining every query row to every candidate of its group costs queries x candidates per
group, which explodes for a large group. Instead both sides are first reduced to distinct
dates per group (bounded by the calendar, not by the row count), then a single sorted pass
per group carries the previous and next candidate date to each query date. The result is
joined back to the query rows on (group, date).

``k_nearest_by_date`` lists the ``k`` nearest instead. Candidates are numbered per group by date in
both directions, so a query date's nearest ones are the next ``k`` places either way, found by an
ordinary equi-join on (group, direction, place).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_by_date(
    queries: DataFrame,
    candidates: DataFrame,
    group: str,
    query_date: str,
    candidate_date: str,
    candidate_id: str,
) -> DataFrame:
    """For each distinct (group, query_date), the candidate whose date is nearest.

    Ties on distance go to the lower candidate id, whether the candidates share a date or lie
    on opposite sides. Returns (group, query_date, candidate_id, candidate_date, distance_days);
    query dates without any candidate in their group are absent.
    """
    per_date = candidates.filter(F.col(group).isNotNull() & F.col(candidate_date).isNotNull()).groupBy(
        group, candidate_date).agg(F.min(candidate_id).alias("_cid"))
    wanted = queries.filter(F.col(group).isNotNull() & F.col(query_date).isNotNull()).select(
        group, F.col(query_date).alias("_d")).distinct()
    events = per_date.select(group, F.col(candidate_date).alias("_d"), F.lit(0).alias("_kind"),
                             F.struct(F.col(candidate_date).alias("d"), F.col("_cid").alias("id")).alias("_cand")).unionByName(
        wanted.select(group, "_d", F.lit(1).alias("_kind"), F.lit(None).cast("struct<d:date,id:bigint>").alias("_cand")))
    order = Window.partitionBy(group).orderBy("_d", "_kind")
    prev = F.last("_cand", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # The next candidate is the last one met when dates run backwards, so both frames only ever grow.
    back = Window.partitionBy(group).orderBy(F.desc("_d"), "_kind")
    nxt = F.last("_cand", ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = events.select(group, "_d", "_kind", prev.alias("_prev"), nxt.alias("_next")).filter(F.col("_kind") == 1)
    d_prev = F.datediff(F.col("_d"), F.col("_prev.d"))
    d_next = F.datediff(F.col("_next.d"), F.col("_d"))
    take_prev = F.col("_next").isNull() | (
        F.col("_prev").isNotNull() & ((d_prev < d_next) | ((d_prev == d_next) & (F.col("_prev.id") <= F.col("_next.id")))))
    best = F.when(take_prev, F.col("_prev")).otherwise(F.col("_next"))
    return carried.select(
        group, F.col("_d").alias(query_date), best.getField("id").alias(candidate_id),
        best.getField("d").alias(candidate_date),
        F.abs(F.datediff(best.getField("d"), F.col("_d"))).alias("distance_days"),
    ).filter(F.col(candidate_id).isNotNull())


def k_nearest_by_date(
    queries: DataFrame,
    candidates: DataFrame,
    group: str,
    query_date: str,
    candidate_date: str,
    candidate_id: str,
    k: int,
) -> DataFrame:
    """For each distinct (group, query_date), its ``k`` nearest candidates, numbered from 1 in ``position``.

    Ties on distance go to the lower candidate id. Candidate ids are expected to be unique. Only the ``k``
    lowest ids of a date can ever be listed, so a group's ordered passes hold at most ``k`` rows a calendar
    day, however many candidates share it. Returns (group, query_date, position, candidate_id,
    candidate_date, distance_days); groups with fewer candidates give fewer rows.
    """
    nth = F.row_number().over(Window.partitionBy(group, "_d").orderBy("_id"))
    usable = candidates.filter(F.col(group).isNotNull() & F.col(candidate_date).isNotNull()).select(
        group, F.col(candidate_date).alias("_d"), F.col(candidate_id).alias("_id")).withColumn("_nth", nth).filter(
        F.col("_nth") <= k)
    # Places when walking to later dates and to earlier ones; within a date the lower id comes first both ways.
    later = F.row_number().over(Window.partitionBy(group).orderBy("_d", "_id"))
    earlier = F.row_number().over(Window.partitionBy(group).orderBy(F.desc("_d"), "_id"))
    placed = usable.select(group, "_d", "_id", later.alias("_later"), earlier.alias("_earlier"))
    sides = placed.select(group, "_d", "_id", F.explode(F.array(
        F.struct(F.lit(True).alias("_ahead"), F.col("_later").alias("_place")),
        F.struct(F.lit(False).alias("_ahead"), F.col("_earlier").alias("_place")))).alias("_at")).select(group, "_d", "_id", "_at.*")

    wanted = queries.filter(F.col(group).isNotNull() & F.col(query_date).isNotNull()).select(
        group, F.col(query_date).alias("_q")).distinct()
    counts = usable.groupBy(group, F.col("_d").alias("_q")).agg(F.count(F.lit(1)).alias("_n"), F.lit(False).alias("_asked"))
    both = counts.unionByName(wanted.select(group, "_q", F.lit(0).cast("long").alias("_n"), F.lit(True).alias("_asked")))
    upto = F.sum("_n").over(Window.partitionBy(group).orderBy("_q"))
    asked = both.select(group, "_q", "_asked", upto.alias("_upto"), F.sum("_n").over(Window.partitionBy(group)).alias("_all")).filter(
        "_asked")
    steps = F.sequence(F.lit(1), F.lit(k))
    walk = asked.select(group, "_q", F.explode(F.concat(
        F.transform(steps, lambda i: F.struct(F.lit(True).alias("_ahead"), (F.col("_upto") + i).alias("_place"))),
        F.transform(steps, lambda i: F.struct(F.lit(False).alias("_ahead"), (F.col("_all") - F.col("_upto") + i).alias("_place"))),
    )).alias("_at")).select(group, "_q", "_at.*")
    met = walk.join(sides, [group, "_ahead", "_place"]).withColumn("_days", F.abs(F.datediff("_d", "_q")))
    position = F.row_number().over(Window.partitionBy(group, "_q").orderBy("_days", "_id"))
    return met.withColumn("position", position).filter(F.col("position") <= k).select(
        group, F.col("_q").alias(query_date), "position", F.col("_id").alias(candidate_id), F.col("_d").alias(candidate_date),
        F.col("_days").alias("distance_days"))
