"""Raw export lines: typing, auditing and slicing text exactly as delivered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import coerce
from ledgerline.operators.bounded import small_side
from ledgerline.operators.ordinal import with_positions
from ledgerline.schema import DATA_COLUMNS, INT_COLUMNS, MONEY_COLUMNS, NAME_MAX_CHARS, TYPE_MAX_CHARS


def lower_case_columns(df: DataFrame) -> DataFrame:
    """Header names in lower case (not trimmed), as the ingest job matches them."""
    return df.toDF(*[c.lower() for c in df.columns])


def typed_column(name: str, text: Column, check_lengths: bool = False) -> Column:
    """One lower-case data column parsed from its text."""
    if name in INT_COLUMNS:
        return coerce.parse_int(text, name)
    if name in MONEY_COLUMNS:
        return coerce.parse_money(text, name)
    value = coerce.parse_text(text)
    if check_lengths:
        limit = TYPE_MAX_CHARS if name == "type" else NAME_MAX_CHARS
        value = F.when(
            F.length(value) > F.lit(limit),
            F.raise_error(F.lit(f"value of column {name} is longer than {limit} characters")),
        ).otherwise(value)
    return value


def typed_columns(lowered: DataFrame, check_lengths: bool = False) -> list[Column]:
    """The eleven typed data columns from a frame with lower-case text columns."""
    return [typed_column(n, F.col(n), check_lengths).alias(n) for n in DATA_COLUMNS]


def coerce_raw_rows(raw: DataFrame) -> DataFrame:
    """Every raw line (repeats kept) with its data columns typed leniently."""
    lowered = lower_case_columns(raw)
    return lowered.select("source_file", "line_no", *typed_columns(lowered))


def coercion_audit(raw: DataFrame) -> DataFrame:
    """Per data column: rows, values defaulted by the parser, values altered.

    One scan with a global aggregate of 23 counters; the eleven result rows
    are unfolded from that single row.
    """
    lowered = lower_case_columns(raw)
    counters = [F.count(F.lit(1)).alias("rows")]
    for name in DATA_COLUMNS:
        c = F.col(name)
        if name in INT_COLUMNS:
            defaulted, altered = coerce.defaulted_number(c), coerce.altered_int(c)
        elif name in MONEY_COLUMNS:
            defaulted, altered = coerce.defaulted_number(c), coerce.altered_money(c)
        else:
            defaulted, altered = coerce.defaulted_text(c), F.lit(False)
        counters.append(F.count_if(defaulted).alias(f"d_{name}"))
        counters.append(F.count_if(altered).alias(f"a_{name}"))
    totals = lowered.agg(*counters)
    per_column = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col("rows").alias("row_count"),
                F.col(f"d_{name}").alias("defaulted"),
                F.col(f"a_{name}").alias("altered"),
            )
            for name in DATA_COLUMNS
        ]
    )
    return totals.select(F.inline(per_column))


def duplicate_lines(raw: DataFrame) -> DataFrame:
    """Lines delivered more than once (equal in every column), with copies."""
    return (
        raw.groupBy(*raw.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("source_file", "line_no", "copies")
    )


def file_summary(raw: DataFrame) -> DataFrame:
    """Per export file: lines, distinct line numbers, last line, defaulted amounts.

    The distinct count is planned as a two-level aggregation (first by file
    and line number), so one very large file is spread over many tasks.
    """
    amount = F.col([c for c in raw.columns if c.lower() == "amount"][0])
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("line_no").alias("distinct_lines"),
        F.max("line_no").alias("max_line"),
        F.count_if(coerce.defaulted_number(amount)).alias("defaulted_amounts"),
    )


def slice_bounds(offset: int = 0, limit: int | None = 100000) -> tuple[int, int | None]:
    """Positions (low, high] of a slice; ``offset <= 0`` skips nothing."""
    low = max(int(offset or 0), 0)
    return low, (None if limit is None else low + int(limit))


QUANTILE_ACCURACY = 10000


def _line_bound(
    lines: DataFrame, source_file: str, rank: float, size: int, below: bool
) -> int | None:
    """A ``line_no`` of one file whose rank is safely below (or above) ``rank``.

    Greenwald-Khanna quantiles place the returned value within
    ``size / accuracy`` ranks of the target; aiming two such steps away
    keeps the bound on the safe side, and the caller verifies it exactly.
    None means no narrowing on that side.
    """
    margin = 2.0 * size / QUANTILE_ACCURACY
    target = (rank - margin) if below else (rank + margin)
    if target <= 0 or target >= size:
        return None
    value = (
        lines.where(F.col("source_file") == F.lit(source_file))
        .agg(F.percentile_approx("line_no", target / size, QUANTILE_ACCURACY))
        .first()[0]
    )
    return None if value is None else int(value)


def row_slice(raw: DataFrame, offset: int = 0, limit: int | None = 100000) -> DataFrame:
    """Lines at positions offset+1..offset+limit in (file, line) order.

    Only lines near the window are ordered. Per-file line counts (one row
    per file) give each file's first position; files wholly inside the
    window are taken whole; in the (at most two) files the window cuts, the
    cut is located by line number with approximate quantiles and checked
    with exact counts, so a very large file is narrowed to the lines near
    the window instead of being sorted. The kept lines are numbered from
    the position of the first of them. Fails when the slice holds no line.
    """
    low, high = slice_bounds(offset, limit)
    per_file = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("__lines"))
    before = Window.orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_file.select(
        "source_file", "__lines", F.coalesce(F.sum("__lines").over(before), F.lit(0)).alias("__start")
    )
    overlap = F.col("__start") + F.col("__lines") > F.lit(low)
    if high is not None:
        overlap = overlap & (F.col("__start") < F.lit(high))
    touched = small_side(starts.where(overlap).select("source_file", "__start", "__lines"))
    ends = touched.agg(
        F.min_by(F.struct("source_file", "__start", "__lines"), "source_file").alias("first"),
        F.max_by(F.struct("source_file", "__start", "__lines"), "source_file").alias("last"),
    ).first()
    if ends["first"] is None:
        raise ValueError(f"no export line after position {low}")
    first, last = ends["first"], ends["last"]

    # Lower cut inside the first touched file, upper cut inside the last.
    origin = int(first["__start"])
    lower = None
    if low > first["__start"]:
        lower = _line_bound(raw, first["source_file"], low - first["__start"], first["__lines"], below=True)
        if lower is not None:
            skipped = raw.where(
                (F.col("source_file") == F.lit(first["source_file"])) & (F.col("line_no") < F.lit(lower))
            ).count()
            if skipped <= low - first["__start"]:
                origin += skipped
            else:
                lower = None
    upper = None
    if high is not None and high < last["__start"] + last["__lines"]:
        upper = _line_bound(raw, last["source_file"], high - last["__start"], last["__lines"], below=False)
        if upper is not None:
            kept = raw.where(
                (F.col("source_file") == F.lit(last["source_file"])) & (F.col("line_no") <= F.lit(upper))
            ).count()
            if kept < high - last["__start"]:
                upper = None

    candidates = raw.join(touched.select("source_file"), "source_file", "left_semi")
    if lower is not None:
        candidates = candidates.where(
            (F.col("source_file") != F.lit(first["source_file"])) | (F.col("line_no") >= F.lit(lower))
        )
    if upper is not None:
        candidates = candidates.where(
            (F.col("source_file") != F.lit(last["source_file"])) | (F.col("line_no") <= F.lit(upper))
        )
    numbered = with_positions(candidates, [F.col("source_file").asc(), F.col("line_no").asc()], "__local")
    position = F.col("__local") + F.lit(origin)
    cond = position > F.lit(low)
    if high is not None:
        cond = cond & (position <= F.lit(high))
    result = numbered.where(cond).select(position.alias("position"), *raw.columns)
    if result.isEmpty():
        raise ValueError(f"no export line after position {low}")
    return result
