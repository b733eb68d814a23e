"""Finding benchmark items inside documents by MinHash containment.

An item is contained in a document when at least ``percent`` of its distinct
word shingles occur there. If so, at most ``100 - percent`` per cent of them are
missing, so of the item's smallest shingle hashes at least one must occur in
the document as soon as more are taken than can be missing. Items are
partitioned by size, and each size takes just that many minima: the search
finds every contained item, however long the document is. Candidates are then
verified on their exact shingle sets.

Everything is built from column functions: documents stream past the minima
without a shuffle while the benchmark is small, and only texts with a candidate
are looked at again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.bounded import materialize, small_side

SHINGLE_WORDS = 5
#: Shingles of all items together that may go to every executor: 16 MB.
MOST_BROADCAST = 2_000_000


def _shingled(rows: DataFrame, runs: Callable[[Column], Column]) -> DataFrame:
    """Adds ``shingles``, which ``runs`` makes of the hashes of a text's words; rows without any are left out."""
    words = F.filter(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"), lambda word: word != "")
    # The words are the one element of an outer array, so that they are made
    # once for a text and not once for each of its shingles.
    hashed = F.array(F.transform(words, lambda word: F.xxhash64(word)))
    return rows.withColumn("shingles", F.transform(hashed, runs)[0]).where(F.size("shingles") > 0)


def _runs(words: Column, width: Column) -> Column:
    """Hashes of all runs of ``width`` words."""
    starts = F.when((F.size(words) >= width) & (width > 0), F.sequence(F.lit(1), F.size(words) - width + 1))
    hashes = F.transform(starts, lambda start: F.xxhash64(F.slice(words, start, width)))
    return F.coalesce(hashes, F.array().cast("array<long>"))


def _item_table(benchmark: DataFrame, width: int) -> DataFrame:
    """(item, width, own): each item's shingles; marked for broadcast if they are few in all."""
    items = materialize(
        _shingled(benchmark, lambda words: _runs(words, F.least(F.size(words), F.lit(width))))
        .where("item is not null")
        .select(
            "item",
            F.least(F.size(F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda word: word != "")), F.lit(width)).alias("width"),
            F.array_sort(F.array_distinct("shingles")).alias("own"),
        )
    )
    held = items.agg(F.sum(F.size("own"))).first()[0] or 0
    return F.broadcast(items) if held <= MOST_BROADCAST else items


def contained_items(
    documents: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    width: int = SHINGLE_WORDS,
    percent: int = 80,
) -> DataFrame:
    """(id, item, containment) for each document and item whose containment is at least ``percent`` / 100.

    Words are compared in lower case. An item with fewer than ``width`` words
    is one shingle and is found wherever a text has just those words in a row. Null and
    blank texts, null ids and empty tables give no rows. Repeated rows count
    once: rows that share an id are reported with their best containment.
    """
    items = _item_table(benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")), width)
    widths = [row["width"] for row in items.select("width").distinct().collect()]  # no more than ``width``

    def all_runs(words: Column) -> Column:
        return F.concat(F.array().cast("array<long>"), *(_runs(words, F.lit(size)) for size in widths))

    can_miss = F.floor(F.size("own") * (100 - percent) / 100).cast("int")
    minima = small_side(items.select("item", F.explode(F.slice("own", 1, can_miss + 1)).alias("shingle")))

    texts = documents.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).where("doc is not null")
    met = (
        _shingled(texts, all_runs)
        .select("doc", F.explode("shingles").alias("shingle"))
        .join(minima, "shingle")
        .select("doc", "item")
        .distinct()
    )
    candidates = small_side(met)
    found = F.size(F.array_intersect("shingles", "own"))
    return (
        _shingled(texts.join(small_side(candidates.select("doc").distinct()), "doc"), all_runs)
        .join(candidates, "doc")
        .join(items.drop("width"), "item")
        .withColumn("found", found)
        .where(100 * F.col("found") >= percent * F.size("own"))
        .groupBy(F.col("doc").alias(id_col), F.col("item").alias(item_col))
        .agg(F.max(F.col("found") / F.size("own")).alias("containment"))
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` without those that contain a benchmark item; rows without an id stay."""
    found = contained_items(documents, benchmark, id_col, text_col).select(F.col(id_col).alias("__found")).distinct()
    return documents.join(found, F.col(id_col) == F.col("__found"), "left_anti")
