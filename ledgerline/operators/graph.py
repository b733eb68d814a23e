"""Transfer-network analyses as iterated joins and aggregations.

Every round is a handful of shuffles over edge and node tables; none
collects a neighbourhood into one task. Rounds are checkpointed to the
shared checkpoint folder, which cuts the lineage (plans stay small however
many rounds run) and lets a lost executor recompute only the current round.
Hub accounts (a payee receiving a tenth of all rows) are join keys with many
edges; adaptive execution splits such skewed join partitions, and edges are
de-duplicated before any round so repeated transfers cost nothing extra.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.bounded import materialize


def undirected_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct links as (hi, lo) with hi > lo; self-links dropped."""
    return (
        edges.where(F.col(src) != F.col(dst))
        .select(F.greatest(src, dst).alias("hi"), F.least(src, dst).alias("lo"))
        .distinct()
    )


def _large_star(links: DataFrame) -> DataFrame:
    # Each node u links its larger neighbours to m(u), the smallest of u
    # and its smaller neighbours: link (hi, lo) becomes (hi, m(lo)).
    best = links.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("m"))
    moved = links.join(best, links["lo"] == best["node"], "left").select(
        "hi", F.coalesce(F.col("m"), F.col("lo")).alias("lo")
    )
    return moved.distinct()


def _small_star(links: DataFrame) -> DataFrame:
    # Each node and its smaller neighbours link to the smallest of them.
    best = links.groupBy("hi").agg(F.min("lo").alias("m"))
    spokes = links.join(best, "hi").select(
        F.greatest("lo", "m").alias("hi"), F.least("lo", "m").alias("lo")
    )
    hubs = best.select("hi", F.col("m").alias("lo"))
    return spokes.unionByName(hubs).where(F.col("hi") != F.col("lo")).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    """Count and 128-bit order-free checksum of distinct links: equal for equal link sets."""
    return tuple(
        links.agg(
            F.count(F.lit(1)),
            F.bit_xor(F.xxhash64("hi", "lo")),
            F.bit_xor(F.xxhash64("lo", "hi", F.lit(1))),
        ).first()
    )


def connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """(node, component, component_size); component is the smallest node.

    Alternates large-star and small-star steps until the link set stops
    changing; the result is a star per component centred on its smallest
    node. The number of rounds grows with the logarithm of the component
    size, not with its diameter.
    """
    nodes = (
        edges.select(F.col("src").alias("node"))
        .unionByName(edges.select(F.col("dst").alias("node")))
        .distinct()
    )
    links = materialize(undirected_edges(edges))
    before = _fingerprint(links)
    for _ in range(max_rounds):
        links = materialize(_small_star(_large_star(links)))
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError("connected components did not converge")
    centre = links.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("centre"))
    labelled = nodes.join(centre, "node", "left").select(
        "node", F.coalesce(F.col("centre"), F.col("node")).alias("component")
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component").select("node", "component", "component_size")


def reach_within(edges: DataFrame, seeds: DataFrame, max_hops: int = 3) -> DataFrame:
    """(node, hops): shortest directed distance from any seed, up to ``max_hops``.

    Breadth-first: each hop joins the new frontier with the distinct edges
    and keeps only nodes not reached before.
    """
    links = materialize(edges.select("src", "dst").distinct())
    reached = materialize(seeds.select("node").distinct().withColumn("hops", F.lit(0)))
    frontier = reached.select("node")
    for hop in range(1, max_hops + 1):
        step = frontier.join(links, frontier["node"] == links["src"]).select(F.col("dst").alias("node")).distinct()
        fresh = materialize(step.join(reached, "node", "left_anti").withColumn("hops", F.lit(hop)))
        reached = materialize(reached.unionByName(fresh))
        frontier = fresh.select("node")
    return reached.select("node", F.col("hops").cast("int").alias("hops"))


def hot_key_fan_out(df: DataFrame, key: str, parts: int) -> DataFrame:
    """(key, fan) for keys holding more than their share of ``df``'s rows.

    A key with ``n`` rows is split into ``ceil(n / target)`` pieces, where
    ``target`` is half a partition's fair share. Since the counts add up to
    the row total, fewer than ``2 * parts`` keys can qualify: the table has
    a proven size bound and is safe to broadcast.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = df.count()
    target = max(1, total // (2 * parts))
    return counts.where(F.col("n") > F.lit(target)).select(
        key, F.ceil(F.col("n") / F.lit(target)).cast("int").alias("fan")
    )


def weighted_pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-6,
    max_rounds: int = 500,
    checkpoint_every: int = 5,
) -> DataFrame:
    """(node, rank) for ``edges(src, dst, weight)``; ranks sum to 1.

    r(v) = (1-d)/N + d * (sum over u->v of r(u) w(u,v)/W(u) + D/N), with D
    the rank held by nodes without outgoing weight. Power iteration until
    the largest relative change of a rank is below ``tolerance``; the
    remaining error is then below tolerance * d / (1 - d).

    The normalized out-links are partitioned once by (source, piece) and
    kept, so rounds join ranks to them without shuffling the edges again.
    A source with very many out-links is split into pieces (by a hash of the
    destination) and its rank is replicated to each piece, so no task holds
    a hot source's edges alone.
    """
    spark = edges.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    weights = edges.groupBy("src", "dst").agg(F.sum("weight").alias("w"))
    out = weights.groupBy("src").agg(F.sum("w").alias("out_w"))
    normalized = materialize(
        weights.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_w")).cast("double").alias("p"))
    )
    fan = F.broadcast(materialize(hot_key_fan_out(normalized, "src", parts)))
    # Persisted, not checkpointed: a checkpoint forgets the partitioning, and
    # lost blocks are cheap to rebuild from the checkpoint of ``normalized``.
    links = (
        normalized.join(fan, "src", "left")
        .withColumn("piece", F.pmod(F.xxhash64("dst"), F.coalesce(F.col("fan"), F.lit(1))).cast("int"))
        .select("src", "piece", "dst", "p")
        .repartition(parts, "src", "piece")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    nodes = materialize(
        weights.select(F.col("src").alias("node"))
        .unionByName(weights.select(F.col("dst").alias("node")))
        .distinct()
        .join(out.select(F.col("src").alias("node"), F.lit(False).alias("dangling")), "node", "left")
        .select("node", F.coalesce("dangling", F.lit(True)).alias("dangling"))
        .repartition(parts, "node")
    )
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node string, rank double")
    ranks = materialize(nodes.withColumn("rank", F.lit(1.0 / n)))
    dangling = ranks.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    held = None
    for round_no in range(1, max_rounds + 1):
        pieces = (
            ranks.select(F.col("node").alias("src"), "rank")
            .join(fan, "src", "left")
            .select("src", "rank", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("fan"), F.lit(1)) - 1)).alias("piece"))
        )
        inflow = (
            links.join(pieces, ["src", "piece"])
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("p")).alias("inflow"))
        )
        # Each row keeps its previous rank, so the convergence figures come
        # from the new table alone, without joining the previous round.
        updated = ranks.join(inflow, ranks["node"] == inflow["dst"], "left").select(
            "node",
            "dangling",
            (
                F.lit((1 - damping) / n)
                + F.lit(damping) * (F.coalesce(F.col("inflow"), F.lit(0.0)) + F.lit(dangling / n))
            ).alias("rank"),
            F.col("rank").alias("previous"),
        )
        # Ranks stay in executor memory between rounds; every few rounds they
        # are checkpointed to the shared folder, which bounds the lineage a
        # lost executor would recompute.
        updated = materialize(updated) if round_no % checkpoint_every == 0 else updated.persist()
        stats = updated.agg(
            F.max(F.abs(F.col("rank") - F.col("previous")) / F.col("rank")).alias("change"),
            F.sum(F.when(F.col("dangling"), F.col("rank"))).alias("dangling"),
        ).first()
        if held is not None:
            held.unpersist()
        held = updated
        ranks, dangling = updated.drop("previous"), stats["dangling"] or 0.0
        if stats["change"] < tolerance:
            result = materialize(ranks.select("node", "rank"))
            held.unpersist()
            links.unpersist()
            return result
    raise RuntimeError("ranks did not converge")
