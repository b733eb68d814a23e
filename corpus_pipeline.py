"""A training corpus from raw documents, in five stages.

Each stage gets what the one before kept, as written to storage, and returns
the documents to go on with: good ones, without recurring lines, one of each
group of near duplicates, free of benchmark items, and finally encoded.
``run(spark, tables_dir)`` applies them to the table ``documents``; ``labels``
and ``benchmark`` are read from the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontaminate, parity_join, piece_codec, quality, template_lines
from ledgerline.llm.queries import piece_model_file
from ledgerline.session import new_workspace, storing
from ledgerline.sources.catalog import load


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, quality.fit(docs, load(spark, tables_dir, "labels")))


def without_recurring_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without recurring lines; those of which nothing else remains are left out."""
    cleaned = template_lines.drop_recurring_lines(docs)
    remains = (F.col("lines_dropped") == 0) | (F.trim("text") != "")
    length = F.when(F.col("lines_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cleaned.where(remains).withColumn("n_chars", length).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and all documents without one."""
    return parity_join.one_of_each_group(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontaminate.drop_contaminated(docs, load(spark, tables_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with their piece ids."""
    encode = piece_codec.encoder(spark, piece_codec.load_pieces(piece_model_file()))
    return docs.withColumn("piece_ids", encode("text"))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_recurring_lines),
    ("n-gram jaccard join", one_of_each_group),
    ("benchmark decontamination", without_benchmark_items),
    ("sentencepiece encoding", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The encoded corpus; every stage's result is kept as Parquet in a folder of this run."""
    folder = new_workspace(spark, "corpus")
    docs = load(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, start=1):
        path = f"{folder}/stage-{number}"
        with storing(spark):
            stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
