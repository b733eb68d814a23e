"""Personal data in texts: fixed patterns, widened by bootstrapped contexts.

E-mail and IP addresses, card and phone numbers are found by their form. They
seed a search for identifiers of unknown form: the two words before an
identifier are a lexical pattern, the tokens with digits that follow it are its
instances. A pattern that nearly always precedes known identifiers of one kind is
trusted and marks its other instances as that kind, too. These vouch for further
patterns in the next round on Spark, though never for the one that found them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.bounded import materialize, small_side

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Runs of digits are taken whole, so long runs are read once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*+")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    after = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > after and _LOCAL.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
            after = domain.end()
        at = text.find("@", domain.end() if domain else at + 1)


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all identifiers of known form, by kind and start; offsets are code points."""
    spans = [("email", *span) for span in _emails(text)]
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match[0].split(".")):
            spans.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = re.sub("[ -]", "", match[0])
        if 16 <= len(digits) <= 19 and _luhn(digits):
            spans.append(("card", *match.span()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 8 <= sum(c.isdigit() for c in match[0]) <= 15:
                spans.append(("phone", *match.span()))
    return spans


def _context(text: str, start: int) -> str:
    """The two words before ``start``, lower-cased; only their last 40 characters each are looked at."""
    return " ".join(word.lower()[-40:] for word in _WORD.findall(text[max(0, start - 82) : start])[-2:])


def _scan(text: str) -> tuple[list[tuple], list[tuple]]:
    known = known_spans(text)
    taken = sorted((a, b) for _, a, b in known)
    tokens = [(kind, a, b, _context(text, a), text[a:b][:80].lower()) for kind, a, b in known]
    following = 0
    for match in _TOKEN.finditer(text):
        a, b = match.span()
        while following < len(taken) and taken[following][1] <= a:
            following += 1
        if following == len(taken) or taken[following][0] >= b:
            tokens.append((None, a, b, _context(text, a), match[0][:80].lower()))
    return known, tokens


def _trusted_patterns(tokens: DataFrame, least_seeds: int, least_confidence: float) -> DataFrame:
    """(context, found_kind): contexts that mark identifiers of one kind.

    In the first round only identifiers of known form vouch for a context. What a
    trusted context precedes then vouches for other contexts, never for itself.
    """
    pairs = tokens.where("context != ''").groupBy("context", "instance").agg(F.max("kind").alias("kind"))
    sizes = pairs.groupBy("context").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= least_seeds)
    edges = materialize(pairs.join(sizes, "context"))
    unknown = edges.where("kind is null").drop("kind")
    seeds = edges.where("kind is not null").select("context", "size", F.col("kind").alias("found_kind"))

    def trusted(support: DataFrame) -> DataFrame:
        counted = support.groupBy("context", "size", "found_kind").agg(F.count(F.lit(1)).alias("n"))
        enough = (F.col("n") >= least_seeds) & (F.col("n") >= least_confidence * F.col("size"))
        return materialize(counted.where(enough).select("context", "found_kind"))

    patterns = trusted(seeds)
    for _ in range(ROUNDS - 1):
        found = (
            unknown.join(patterns, "context")
            .groupBy("instance", "found_kind")
            .agg(F.min("context").alias("by"), F.max("context").alias("also_by"))
        )
        vouched = unknown.join(found, "instance").where("by != context or also_by != context")
        patterns = trusted(seeds.unionByName(vouched.select(*seeds.columns)))
    return patterns


def personal_data(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    least_seeds: int = 5,
    least_confidence: float = 0.8,
) -> DataFrame:
    """Each row's id with ``known`` and ``added``: arrays of (place, kind, start, end), in order.

    ``known`` has the identifiers of known form, ``added`` those found by
    context; ``place`` numbers the kinds. A context is trusted when ``least_seeds``
    different identifiers follow it, and at least the share ``least_confidence`` of
    all the different tokens with digits that do. Null and empty texts
    have empty arrays; repeated rows each keep their row.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_scan(text or "") for text in batch["text"]]
            known = [[(KINDS.index(k), k, a, b) for k, a, b in spans] for spans, _ in found]
            rows = {"id": batch["id"], "row": batch["row"], "known": known, "tokens": [tokens for _, tokens in found]}
            yield pd.DataFrame({name: pd.Series(list(column), dtype=object) for name, column in rows.items()})

    span = "array<struct<place int, kind string, start int, end int>>"
    token = "array<struct<kind string, start int, end int, context string, instance string>>"
    id_type = documents.select(id_col).schema[0].dataType.simpleString()
    scanned = materialize(
        documents.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"))
        .mapInPandas(scan, f"id {id_type}, row long, known {span}, tokens {token}")
    )
    tokens = scanned.select("row", F.explode("tokens").alias("token")).select("row", "token.*")
    patterns = small_side(_trusted_patterns(tokens, least_seeds, least_confidence))
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("found_kind")).cast("int") - 1
    added = (
        tokens.where("kind is null")
        .join(patterns, "context")
        .groupBy("row")
        .agg(F.array_sort(F.collect_set(F.struct(place.alias("place"), F.col("found_kind").alias("kind"), "start", "end"))).alias("added"))
    )
    return scanned.join(added, "row", "left").select(
        F.col("id").alias(id_col), "known", F.coalesce("added", F.array().cast(span)).alias("added")
    )
