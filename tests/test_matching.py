"""Nearest-date matching and connected components against brute-force versions."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from staffline.operators.graph import connected_components
from staffline.operators.matching import nearest_by_date
from staffline.plans.recruiting import applicant_dedup_clusters


def brute_nearest(queries, candidates):
    """Join every query to every candidate of its group and rank by distance, then id."""
    joined = queries.join(candidates, "g").withColumn("dist", F.abs(F.datediff("c_date", "q_date")))
    w = Window.partitionBy("g", "q_date").orderBy("dist", "cid")
    return joined.withColumn("rn", F.row_number().over(w)).filter("rn = 1").select("g", "q_date", "cid", "c_date", "dist")


def test_nearest_matches_brute_force(spark):
    rng = random.Random(5)
    base = dt.date(2024, 1, 1)
    cands = [(rng.randint(0, 4), i, base + dt.timedelta(days=rng.randint(0, 60))) for i in range(300)]
    cands += [(1, 1000, None), (None, 1001, base)]
    queries = [(rng.randint(0, 5), base + dt.timedelta(days=rng.randint(-20, 80))) for _ in range(400)]
    queries += [(None, base), (2, None)]
    q = spark.createDataFrame(queries, "g int, q_date date")
    c = spark.createDataFrame(cands, "g int, cid bigint, c_date date")
    got = nearest_by_date(q, c, "g", "q_date", "c_date", "cid").select("g", "q_date", "cid", "c_date", "distance_days")
    want = brute_nearest(q.dropna().distinct(), c.dropna())
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_nearest_ties(spark):
    q = spark.createDataFrame([(1, dt.date(2024, 1, 10))], "g int, q_date date")
    # 3 days before (id 5) and 2 days after (id 9): the later one wins.
    c = spark.createDataFrame([(1, 5, dt.date(2024, 1, 7)), (1, 9, dt.date(2024, 1, 12))], "g int, cid bigint, c_date date")
    assert nearest_by_date(q, c, "g", "q_date", "c_date", "cid").first()["cid"] == 9
    # Equal distance on both sides, and two on one date: the lowest id wins.
    c2 = spark.createDataFrame([(1, 7, dt.date(2024, 1, 8)), (1, 4, dt.date(2024, 1, 12)), (1, 3, dt.date(2024, 1, 12))],
                               "g int, cid bigint, c_date date")
    assert nearest_by_date(q, c2, "g", "q_date", "c_date", "cid").first()["cid"] == 3


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for node, key in edges:
        find(node)
        if key is not None:
            by_key.setdefault(key, []).append(node)
    for nodes in by_key.values():
        for n in nodes[1:]:
            a, b = find(nodes[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in parent}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    edges = [(n, f"k{rng.randint(0, 120)}") for n in range(300) for _ in range(rng.randint(0, 2))]
    edges += [(1000 + i, "chain" + str(i)) for i in range(30)] + [(1000 + i, "chain" + str(i + 1)) for i in range(30)]
    df = spark.createDataFrame(edges, "node bigint, key string")
    got = {r.node: r.component for r in connected_components(df, "node", "key").collect()}
    want = union_find(edges)
    assert got == {n: want[n] for n in got}
    assert set(got) == {n for n, _ in edges}


def test_dedup_clusters(spark):
    # Invented applicants; contact details are made up for the test.
    rows = [
        (1, " A@X.org", None), (2, "a@x.org\t", "555-555-0101"), (3, None, "1 555 555 0101"), (4, None, "(555) 555-0101"),
        (5, "", ""), (6, None, None), (7, "b@y.org", None), (8, "B@Y.ORG", "999"),
    ]
    df = spark.createDataFrame(rows, "applicant_id bigint, email string, phone_number string")
    got = {r.applicant_id: (r.cluster_id, r.cluster_size) for r in applicant_dedup_clusters(df).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 5: (5, 1), 6: (6, 1), 7: (7, 2), 8: (7, 2)}


def test_dedup_clusters_match_sql(spark, scratch):
    from staffline.plans.recruiting import APPLICANT_DEDUP_CLUSTERS_SQL, run_applicant_dedup_clusters
    from tests.frames import assert_same

    # Invented applicants; contact details are made up for the test. Chains link through
    # alternating e-mail and phone matches.
    rng = random.Random(11)
    rows = []
    for i in range(1, 400):
        email = rng.choice([None, "", f" U{rng.randint(0, 150)}@Example.org ", f"u{rng.randint(0, 150)}@example.org"])
        phone = rng.choice([None, "", f"1-555-{rng.randint(0, 150):04d}", f"(555) {rng.randint(0, 150):04d}", "12345678901"])
        rows.append((i, email, phone))
    df = spark.createDataFrame(rows, "applicant_id bigint, email string, phone_number string")
    df.write.parquet(f"{scratch}/applicants.parquet")
    got = run_applicant_dedup_clusters(spark, scratch)
    assert got.filter("cluster_size > 1").count() > 0
    assert_same(got, APPLICANT_DEDUP_CLUSTERS_SQL, scratch)


def test_long_chain_settles_within_default_rounds(spark):
    # A chain of 150 records, each linked to the next, numbered so the smallest id sits at the
    # far end; one round per link would exceed the default round limit.
    n = 150
    edges = [(n - i, f"k{i}") for i in range(n)] + [(n - i, f"k{i + 1}") for i in range(n)]
    df = spark.createDataFrame(edges, "node bigint, key string")
    got = {r.node: r.component for r in connected_components(df, "node", "key").collect()}
    assert got == {i: 1 for i in range(1, n + 1)}


def test_components_with_a_hot_key(spark):
    # One key shared by a third of all records, plus small random links among the rest.
    rng = random.Random(5)
    n = 3000
    edges = [(i, "hot") for i in range(0, n, 3)]
    edges += [(i, f"k{rng.randint(0, 900)}") for i in range(n) if i % 3]
    df = spark.createDataFrame(edges, "node bigint, key string")
    got = {r.node: r.component for r in connected_components(df, "node", "key").collect()}
    want = union_find(edges)
    assert got == want
    assert sum(1 for v in got.values() if v == 0) >= n // 3
