"""The corpus jobs over a folder of tables: ``job(spark, tables_dir) -> DataFrame``.

They read ``documents`` (doc_id, text, lang, source, n_chars) and, where named,
``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text) and
``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    decontaminate,
    language_id,
    parity_join,
    passages,
    personal_data,
    phrases,
    piece_codec,
    quality,
    repeated_bytes,
    suffix_tree,
    template_lines,
    vector_search,
)
from ledgerline.sources.catalog import load

PIECE_MODEL = "piece_bpe_32k.model"


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def piece_model_file() -> str:
    """The SentencePiece model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def line_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text without recurring lines, and how many were dropped."""
    cleaned = template_lines.drop_recurring_lines(load(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "lines_dropped", "text")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with the size of its 4-word shingle set and its near-duplicate component."""
    return parity_join.near_duplicate_components(load(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the share of it found."""
    return decontaminate.contained_items(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's piece ids, and whether they decode to its very text."""
    pieces = piece_codec.load_pieces(piece_model_file())
    encode = piece_codec.checked_encoder(spark, pieces)
    encoded = load(spark, tables_dir, "documents").select("doc_id", encode("text").alias("encoded"))
    return encoded.select("doc_id", F.size("encoded.piece_ids").alias("n_pieces"), "encoded.piece_ids", "encoded.round_trip")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality score, learned from the labels of four fifths of the documents."""
    documents = load(spark, tables_dir, "documents")
    weights = quality.fit(documents, load(spark, tables_dir, "labels").where(_fold(5) != 0))
    scored = documents.select(
        "doc_id", (_fold(5) == 0).alias("held_out"), quality.scorer(documents, weights)("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learned from four fifths of the documents."""
    documents = load(spark, tables_dir, "documents")
    identify = language_id.identifier(language_id.learn_prototypes(documents.where(_fold(5) != 0)))
    return documents.select("doc_id", (_fold(5) == 0).alias("held_out"), identify("text").alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return vector_search.nearest(load(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that occur in several documents, clustered, with the one to keep."""
    return passages.repeated_passages(load(spark, tables_dir, "documents"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of each document: counts by kind, a digest of the known spans, and all spans."""
    found = personal_data.personal_data(load(spark, tables_dir, "documents"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, personal_data.KINDS),
        F.sha2(written(F.col("known")), 256).alias("base_sha256"),
        written(F.array_sort(F.concat("known", "added"))).alias("spans"),
    )


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's log10 probability under word frequencies and under a suffix tree, learned from six sevenths."""
    return suffix_tree.score_texts(load(spark, tables_dir, "documents"), _fold(7) == 2)


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps without the 50-byte strings of earlier documents: sizes and a digest of the rest."""
    found = repeated_bytes.repeated_ranges(load(spark, tables_dir, "documents"))

    @F.pandas_udf("string")
    def digest(texts: pd.Series, bounds: pd.Series) -> pd.Series:
        return pd.Series([hashlib.sha256(repeated_bytes.remaining_bytes(*row)).hexdigest() for row in zip(texts, bounds)], dtype=object)

    removed = F.aggregate("bounds", F.lit(0).cast("long"), lambda before, bound: bound - before)
    return found.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        (F.size("bounds") / 2).cast("long").alias("n_spans"),
        digest("text", "bounds").alias("kept_sha256"),
    )


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2,000 phrases whose words most belong together."""
    return phrases.collocations(load(spark, tables_dir, "documents"))
