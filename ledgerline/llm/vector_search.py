"""Nearest vectors by cosine through randomly rotated one-bit codes.

Each vector is normalised, rotated into ``CODE_FACTOR`` times as many random
directions, and reduced to the signs. A code's inner product with a rotated
query, divided by the code's own alignment with its vector, estimates the
cosine without bias, and the alignment also bounds the error. A vector is
reranked on the original values unless its upper bound lies below the k-th best
lower bound, so the result is exact wherever the bounds hold.

Vectors and queries are packed into blocks; every query block meets every
vector block, and only the k best of each meeting are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators.bounded import materialize

CODE_FACTOR = 4
#: Width of the error bounds in standard deviations.
BOUND_WIDTH = 3.5
VECTORS_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 512


def rotation(dimensions: int, seed: int = 11) -> np.ndarray:
    """Orthonormal columns that carry a vector into ``CODE_FACTOR`` times as many directions."""
    drawn = np.random.default_rng(seed).standard_normal((CODE_FACTOR * dimensions, dimensions))
    return np.linalg.qr(drawn)[0]


def one_bit_codes(unit: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of the rotated rows, and each row's inner product with its own code."""
    turned = unit @ turn.T
    return np.packbits(turned >= 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])


def estimates(codes: np.ndarray, aligned: np.ndarray, queries: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosines (vectors by queries) and the error bound of each vector."""
    width = turn.shape[0]
    signs = np.unpackbits(codes, axis=1, count=width).astype(np.float32) * 2 - 1
    inner = signs @ (queries @ turn.T).T.astype(np.float32) / np.sqrt(width)
    return inner / aligned[:, None], BOUND_WIDTH * np.sqrt(np.maximum(1 / aligned**2 - 1, 0) / (width - 1))


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """(dim, ids, vectors, codes, aligned): usable vectors packed by length, up to ``size`` together."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, list[tuple[int, np.ndarray]]] = {}

        def block(dim: int) -> pd.DataFrame:
            rows = held.pop(dim)
            matrix = np.array([v for _, v in rows])
            codes, aligned = one_bit_codes(matrix / np.linalg.norm(matrix, axis=1, keepdims=True), rotation(dim))
            ids = np.array([i for i, _ in rows], dtype=np.int64)
            parts = {"ids": ids, "vectors": matrix, "codes": codes, "aligned": aligned}
            return pd.DataFrame({"dim": [dim], **{k: [v.tobytes()] for k, v in parts.items()}})

        for batch in batches:
            for key, value in zip(batch["id"], batch["vector"]):
                vector = np.asarray(value, dtype=np.float64)
                if len(vector) and np.isfinite(vector).all() and vector.any():
                    held.setdefault(len(vector), []).append((key, vector))
                    if len(held[len(vector)]) == size:
                        yield block(len(vector))
        for dim in list(held):
            yield block(dim)

    return vectors.mapInPandas(pack, "dim int, ids binary, vectors binary, codes binary, aligned binary")


def _best(q_id: int, query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    others = ids != q_id
    ids, vectors = ids[others], vectors[others]
    score = (vectors * query).sum(axis=1) / (np.linalg.norm(vectors, axis=1) * np.linalg.norm(query))
    order = np.lexsort((ids, -score))
    order = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    return ids[order], score[order]


def nearest(
    vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 5
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest other rows of each query row by cosine.

    Ties go to the smaller id. Vectors that are null, empty, all zero, or hold a
    null or non-finite value take no part, nor do rows with a null id; vectors
    are compared with those of equal length. Repeated rows are compared with
    other ids only, and an id is listed once. Fewer candidates give fewer rows.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks")
    ).where(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
    indexed = materialize(_blocks(rows.select("id", "vector"), VECTORS_PER_BLOCK))
    shards = max(1, indexed.count())
    asked = _blocks(rows.where("asks").select("id", "vector"), QUERIES_PER_BLOCK).select(
        "dim", F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors")
    )
    # Every shard of the index gets all query blocks.
    meetings = (
        asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
        .join(indexed.withColumn("shard", F.pmod(F.xxhash64("ids"), F.lit(shards)).cast("int")), ["dim", "shard"])
        .select("dim", "q_ids", "q_vectors", "ids", "vectors", "codes", "aligned")
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                turn = rotation(row.dim)
                ids, q_ids = np.frombuffer(row.ids, np.int64), np.frombuffer(row.q_ids, np.int64)
                matrix, queries = (np.frombuffer(x).reshape(-1, row.dim) for x in (row.vectors, row.q_vectors))
                codes = np.frombuffer(row.codes, np.uint8).reshape(len(ids), -1)
                unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
                likely, error = estimates(codes, np.frombuffer(row.aligned), unit, turn)
                # An id counts once, by its best row. One more than k: the query itself may be among them.
                by_id = np.argsort(ids, kind="stable")
                starts = np.flatnonzero(np.append(True, np.diff(ids[by_id]) != 0))
                least = np.maximum.reduceat((likely - error[:, None])[by_id], starts, axis=0)
                place = max(0, len(least) - k - 1)
                floor = np.partition(least, place, axis=0)[place]
                chosen = likely + error[:, None] >= floor
                for j, q_id in enumerate(q_ids):
                    near = np.flatnonzero(chosen[:, j])
                    found, score = _best(q_id, queries[j], ids[near], matrix[near], k)
                    yield pd.DataFrame({"query_id": q_id, "vec_id": found, "score": score})

    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        meetings.mapInPandas(search, "query_id long, vec_id long, score double")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
