"""Removing recurring lines by their templates.

Lines descend a tree of fixed depth: first by their number of tokens, then by
their leading tokens, then to a leaf that fixes all other tokens but one
variable field. Tokens with a digit (dates, counters, prices) are variable
everywhere. Longer lines with such tokens also reach leaves in which one third of the
remaining tokens is variable, so "Posted by <anyone> on <date>" is one template. Lines
of words alone don't: sentences that say the same of different things are no records. A template
needs words that stay: at least ``LEAST_WORDS``, and no fewer than it has variable
tokens. Lines with less, such as the rows of a table of numbers, differ in what
they say, so only their exact text is their leaf. A leaf
reached from lines of many documents is a recurring template; the first line
that reached it stays, all others are dropped.

Leaves are 64-bit hashes: counting and matching move a few numbers per line,
never its text, and counts combine before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import CASED_CODES, mix, powers, span_hashes, text_blocks, word_bounds
from ledgerline.operators.bounded import materialize

LEADING_TOKENS = 2
FIELD_PARTS = 3
#: Fixed tokens with a letter and without a digit that a template has at least.
LEAST_WORDS = 2
#: Two documents don't share so many fixed words in one line by chance.
LONG_LINE_WORDS = 20
_LEAST_FOR_FIELDS = LEADING_TOKENS + 2 * FIELD_PARTS
_STEP = 0xD6E8FEB86659FD93
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)
_ANY = np.uint64(0xA5A5A5A5)
_LONG = np.uint64(1)
_LETTER = np.arange(256) >= 128
_LETTER[[*range(65, 91), *range(97, 123)]] = True


def _is_template(words: np.ndarray, variable: np.ndarray) -> np.ndarray:
    return (words >= LEAST_WORDS) & (words >= variable)


def line_leaves(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text number, line number, leaf) of every line of each block of texts, one row for each leaf.

    Odd leaves are those of long lines, which recur from two documents on.
    """
    seen = 0
    for data, offsets in text_blocks(texts):
        starts, ends = word_bounds(data)
        digits = np.append(0, np.cumsum((data >= 48) & (data < 58)))
        letters = np.append(0, np.cumsum(_LETTER[data]))
        varies = digits[ends] > digits[starts]
        tokens = np.where(varies, _ANY, span_hashes(data, starts, ends))
        variable = np.append(0, np.cumsum(varies))
        fixed = np.append(0, np.cumsum(~varies & (letters[ends] > letters[starts])))
        breaks = np.append(0, np.cumsum(data == 10))
        line = breaks[starts]
        first = np.flatnonzero(np.r_[True, line[1:] != line[:-1]]) if len(line) else np.zeros(0, dtype=np.int64)
        count = np.diff(np.append(first, len(line)))

        total = np.zeros(len(tokens) + 1, dtype=np.uint64)
        np.cumsum(tokens * powers(_STEP, len(tokens)), out=total[1:])
        inverse = powers(_STEP_INVERSE, len(tokens) + 1)

        def span(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            return mix((total[b] - total[a]) * inverse[a])

        head = first + np.minimum(LEADING_TOKENS, count)
        node = mix(span(first, head) + count.astype(np.uint64))
        end = first + count
        words, others = fixed[end] - fixed[first], variable[end] - variable[first]
        exact = span_hashes(data, starts[first], ends[end - 1], CASED_CODES)
        rows = [np.arange(len(first))]
        leaves = [np.where(_is_template(words, others), mix(node + span(head, end)), mix(exact + _ANY))]
        leaves[0] = leaves[0] & ~_LONG | (_is_template(words, others) & (words >= LONG_LINE_WORDS)).astype(np.uint64)
        wide = np.flatnonzero(count >= _LEAST_FOR_FIELDS)
        for part in range(FIELD_PARTS):
            rest = end[wide] - head[wide]
            a, b = head[wide] + rest * part // FIELD_PARTS, head[wide] + rest * (part + 1) // FIELD_PARTS
            digits_left = others[wide] - variable[b] + variable[a]
            kept = _is_template(words[wide] - fixed[b] + fixed[a], digits_left + b - a) & (digits_left > 0)
            rows.append(wide[kept])
            leaves.append(mix(mix(node[wide] + span(head[wide], a)) + span(b, end[wide]) + np.uint64(part + 1))[kept] & ~_LONG)
        at = np.concatenate(rows)
        word = first[at]
        text = np.searchsorted(offsets, starts[word], side="right") - 1
        yield text + seen, line[word] - breaks[offsets[text]], np.concatenate(leaves).view(np.int64)
        seen += len(offsets) - 1


def drop_recurring_lines(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    least_documents: int = 5,
) -> DataFrame:
    """``documents`` with recurring lines taken out of the text, and the column ``lines_dropped``, which replaces any of that name.

    A template recurs when at least ``least_documents`` documents have it, or two
    if it fixes ``LONG_LINE_WORDS`` words and leaves only tokens with digits open.
    Its first line, by document id and line number, stays. Lines of every length
    count, but for blank ones. Repeated rows count as one document and keep
    the same lines. Null and empty texts, and rows with a null id, stay as they
    are with nothing dropped; other columns are unchanged. A text that loses
    all its lines becomes empty.
    """
    version = F.xxhash64(F.col(text_col))

    def leaves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            docs, versions = batch["doc"].to_numpy(), batch["version"].to_numpy()
            for text, line, leaf in line_leaves(batch["text"]):
                yield pd.DataFrame({"leaf": leaf, "doc": docs[text], "version": versions[text], "line": line})

    texts = documents.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc"), version.alias("version"), F.col(text_col).alias("text")
    )
    lines = materialize(texts.mapInPandas(leaves, "leaf long, doc long, version long, line int"))
    place = F.struct("version", "line")
    recurring = (
        lines.groupBy("leaf", "doc")
        .agg(F.min(place).alias("first"))
        .groupBy("leaf")
        .agg(F.count(F.lit(1)).alias("documents"), F.min(F.struct("doc", "first")).alias("kept"))
        .where(F.col("documents") >= F.when(F.col("leaf") % 2 != 0, min(2, least_documents)).otherwise(least_documents))
        .select("leaf", F.col("kept.doc").alias("kept_doc"), F.col("kept.first").alias("kept_place"))
    )
    dropped = (
        lines.join(recurring, "leaf")
        .where((F.col("doc") != F.col("kept_doc")) | (place != F.col("kept_place")))
        .groupBy(F.col("doc").alias("__doc"), F.col("version").alias("__version"))
        .agg(F.collect_set("line").alias("__lines"))
    )

    @F.pandas_udf("string")
    def without(texts: pd.Series, numbers: pd.Series) -> pd.Series:
        out = []
        for text, gone in zip(texts, numbers):
            if text is not None:
                away = set(gone.tolist())
                text = "\n".join(part for i, part in enumerate(text.split("\n")) if i not in away)
            out.append(text)
        return pd.Series(out, dtype=object)

    # Else a later filter on the text runs the function a second time, in further Python workers.
    once = without.asNondeterministic()
    touched = F.when(F.col("__lines").isNotNull(), F.col(text_col))
    return (
        documents.join(dropped, (F.col(id_col).cast("long") == F.col("__doc")) & (version == F.col("__version")), "left")
        .withColumn(text_col, F.coalesce(once(touched, F.col("__lines")), F.col(text_col)))
        .withColumn("lines_dropped", F.coalesce(F.size("__lines"), F.lit(0)))
        .drop("__doc", "__version", "__lines")
    )
