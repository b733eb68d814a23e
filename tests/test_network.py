"""Network and model jobs against brute-force versions and held-out accuracy."""

from __future__ import annotations

import numpy as np
from compare import assert_same_rows
from compare import tables
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ledgerline.operators import graph, transform
from ledgerline.operators import models as operators
from ledgerline.plans import models, network
from ledgerline.schema import LANDING_SCHEMA

SCALE = tables("sf0.01")


def _transfers(spark, types):
    valid = transform.valid_rows(spark.read.schema(LANDING_SCHEMA).parquet(f"{SCALE}/txn_landing.parquet"))
    return [tuple(r) for r in valid.where(F.col("type").isin(types)).select("nameorig", "namedest", "amount").collect()]


def test_components_match_union_find(spark):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, _ in _transfers(spark, ["TRANSFER"]):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=lambda s: s.encode())] = min(ra, rb, key=lambda s: s.encode())
    members = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    want = {}
    for group in members.values():
        smallest = min(group, key=lambda s: s.encode())
        for node in group:
            want[node] = (smallest, len(group))
    got = {r["account"]: (r["component"], r["component_size"]) for r in
           network.account_flow_components(spark, SCALE).collect()}
    assert got == want


def test_components_of_a_long_chain(spark):
    # a path of 64 accounts needs many rounds of naive label propagation
    names = [f"A{i:03d}" for i in range(64)]
    edges = spark.createDataFrame(list(zip(names[1:], names[:-1])) + [("Z1", "Z2"), ("Z3", "Z3")], "src string, dst string")
    got = {r["node"]: (r["component"], r["component_size"]) for r in graph.connected_components(edges).collect()}
    assert got["A063"] == ("A000", 64) and got["Z2"] == ("Z1", 2) and got["Z3"] == ("Z3", 1)


def test_rank_matches_power_iteration(spark):
    edges = _transfers(spark, ["TRANSFER"])
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    weight = {}
    for a, b, w in edges:
        weight[(index[a], index[b])] = weight.get((index[a], index[b]), 0.0) + float(w)
    src = np.array([k[0] for k in weight]), np.array([k[1] for k in weight])
    w = np.array(list(weight.values()))
    out = np.zeros(n)
    np.add.at(out, src[0], w)
    p = w / out[src[0]]
    dangling = out == 0
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        inflow = np.zeros(n)
        np.add.at(inflow, src[1], r[src[0]] * p)
        r = 0.15 / n + 0.85 * (inflow + r[dangling].sum() / n)
    got = {row["account"]: row["rank"] for row in network.account_flow_rank(spark, SCALE).collect()}
    assert len(got) == n
    worst = max(abs(got[name] - r[i]) / r[i] for name, i in index.items())
    assert worst < 1e-3
    assert abs(sum(got.values()) - 1.0) < 1e-6


def test_fraud_reach_matches_recursive_sql(spark):
    assert_same_rows(network.fraud_reach(spark, SCALE), SCALE, network.FRAUD_REACH_SQL)


def test_fraud_scores_rank_fraud_first(spark):
    scores = models.fraud_model_scores(spark, SCALE)
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert scores.where(F.col("id") % 5 != 0).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(
        scores.withColumn("label", F.col("isfraud").cast("double"))
    )
    assert auc >= 0.9


def test_training_rows_are_spread_however_the_source_is_split(spark):
    spread = operators.spread_rows(spark.range(2000).coalesce(1), rows_per_partition=100)
    sizes = [len(ids) for ids in spread.rdd.glom().collect()]
    assert len(sizes) == 20 and max(sizes) <= 120
    assert sorted(r["id"] for r in spread.collect()) == list(range(2000))
    assert operators.spread_rows(spark.range(100).coalesce(1), rows_per_partition=100).rdd.getNumPartitions() == 1


def test_segments_cover_every_sender(spark):
    segments = models.account_segments(spark, SCALE)
    snapshot = transform.snapshot_rows(spark.read.schema(LANDING_SCHEMA).parquet(f"{SCALE}/txn_landing.parquet"))
    assert segments.count() == snapshot.select("nameorig").distinct().count()
    assert segments.select("segment").distinct().count() > 1


def test_rank_with_a_hot_source(spark):
    # one account sends to 400 others; the rest form a small ring
    edges = [("HUB", f"D{i:03d}", 1.0 + i % 7) for i in range(400)] + [("A", "B", 2.0), ("B", "C", 1.0), ("C", "A", 4.0)]
    df = spark.createDataFrame(edges, "src string, dst string, weight double")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    try:
        assert graph.hot_key_fan_out(df, "src", 4).first()["fan"] > 1
        got = {r["node"]: r["rank"] for r in graph.weighted_pagerank(df, tolerance=1e-7).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = {}
    for a, _, w in edges:
        out[a] = out.get(a, 0.0) + w
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        nxt = np.zeros(n)
        for a, b, w in edges:
            nxt[index[b]] += r[index[a]] * w / out[a]
        dangling = sum(r[index[v]] for v in nodes if v not in out)
        r = 0.15 / n + 0.85 * (nxt + dangling / n)
    assert max(abs(got[v] - r[index[v]]) / r[index[v]] for v in nodes) < 1e-5
