"""Incremental order table: range reruns, emptied partitions, audit and grain checks."""

import datetime as dt

import pytest

from staffline.operators.quality import AuditFailure, check_grain
from staffline.plans.materialize import materialize_time_range, orders_per_item, publish_orders_per_item
from staffline.sinks.tables import partition_values
from staffline.workspace import run_database

# The seven seed orders as (id, item, day of January 2020).
SEED = [(1, 2, 1), (2, 1, 1), (3, 3, 3), (4, 1, 4), (5, 1, 5), (6, 1, 6), (7, 1, 7)]


def seed(spark, rows=SEED):
    return spark.createDataFrame([(i, it, dt.date(2020, 1, d)) for i, it, d in rows], "id bigint, item_id bigint, event_date date")


def test_full_seed_counts(spark):
    got = sorted((r.item_id, r.num_orders) for r in orders_per_item(seed(spark)).collect())
    assert got == [(1, 5), (2, 1), (3, 1)]


def test_model_case(spark):
    rows = seed(spark, [(1, 1, 1), (2, 1, 1), (3, 2, 1)])
    assert sorted((r.item_id, r.num_orders) for r in orders_per_item(rows).collect()) == [(1, 2), (2, 1)]


def test_range_rerun_keeps_other_dates_and_drops_emptied(spark):
    db = run_database(spark, "test_orders")
    table = f"{db}.incremental"
    materialize_time_range(seed(spark), table, dt.date(2020, 1, 1), dt.date(2020, 1, 7))
    kept = materialize_time_range(seed(spark), table, dt.date(2020, 1, 3), dt.date(2020, 1, 5))
    assert sorted(r.id for r in kept.collect()) == [3, 4, 5]
    # Rerun January 3-5 from a seed that no longer has January 4: its partition goes.
    changed = seed(spark, [r for r in SEED if r[2] != 4] + [(8, 9, 1)])
    materialize_time_range(changed, table, dt.date(2020, 1, 3), dt.date(2020, 1, 5))
    assert "2020-01-04" not in partition_values(spark, table, "event_date")
    everything = sorted(r.id for r in spark.table(table).collect())
    assert everything == [1, 2, 3, 5, 6, 7]


def test_audit_blocks_publishing(spark):
    db = run_database(spark, "test_orders")
    bad = seed(spark, SEED + [(9, -1, 2)])
    with pytest.raises(AuditFailure):
        publish_orders_per_item(spark, bad, db)
    assert not spark.catalog.tableExists(f"{db}.orders_per_item")
    ok = publish_orders_per_item(spark, seed(spark, SEED + [(10, 0, 2), (11, None, 2)]), db)
    assert sorted((r.item_id is None, r.item_id or 0, r.num_orders) for r in ok.collect())[-1] == (True, 0, 1)


def test_grain(spark):
    rows = seed(spark, SEED + [(1, 5, 9)]).union(seed(spark, [(None, 1, 1), (None, 2, 2)]))
    got = sorted((r.id is None, r.id or 0, r.rows) for r in check_grain(rows, ["id"]).collect())
    assert got == [(False, 1, 2), (True, 0, 2)]
