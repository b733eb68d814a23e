"""Transfer-network jobs over valid landing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import graph, transform
from ledgerline.plans.reports import VALID_ROW_SQL
from ledgerline.sources import catalog


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transform.valid_rows(catalog.landing(spark, tables_dir))


def transfer_edges(valid: DataFrame, types: list[str]) -> DataFrame:
    """Directed (src, dst, weight) edges of the given transaction types."""
    return valid.where(F.col("type").isin(types)).select(
        F.col("nameorig").alias("src"), F.col("namedest").alias("dst"), F.col("amount").cast("double").alias("weight")
    )


def account_flow_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts linked by transfers (either direction), grouped into components."""
    edges = transfer_edges(_valid(spark, tables_dir), ["TRANSFER"])
    return graph.connected_components(edges).select(
        F.col("node").alias("account"), "component", "component_size"
    )


def fraud_reach(spark: SparkSession, tables_dir: str, max_hops: int = 3) -> DataFrame:
    """Accounts within ``max_hops`` transfers or cash-outs of a fraud destination."""
    valid = _valid(spark, tables_dir)
    edges = transfer_edges(valid, ["TRANSFER", "CASH_OUT"])
    seeds = valid.where(F.col("isfraud") == 1).select(F.col("namedest").alias("node"))
    return graph.reach_within(edges, seeds, max_hops).select(F.col("node").alias("account"), "hops")


def account_flow_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted PageRank of accounts over money moved by transfers."""
    edges = transfer_edges(_valid(spark, tables_dir), ["TRANSFER"])
    return graph.weighted_pagerank(edges, tolerance=1e-5).select(F.col("node").alias("account"), "rank")


FRAUD_REACH_SQL = f"""
WITH RECURSIVE valid AS (SELECT * FROM txn_landing WHERE {VALID_ROW_SQL}),
edges AS (SELECT DISTINCT nameorig AS src, namedest AS dst FROM valid WHERE type IN ('TRANSFER', 'CASH_OUT')),
walk(node, hops) AS (
  SELECT DISTINCT namedest, 0 FROM valid WHERE isfraud = 1
  UNION
  SELECT e.dst, w.hops + 1 FROM walk w JOIN edges e ON e.src = w.node WHERE w.hops < 3)
SELECT node AS account, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY node
"""
