"""Validity rules of the transform, as named column predicates.

A landing row is published only when it breaks none of the rules below. Each
rule is a Column that is true when the row breaks it and is never null, so
the same list drives the filter, the quarantine reasons and the per-rule
counts. A null value breaks only its own ``*_null`` rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schema import TRANSACTION_TYPES


def _is_null(name: str) -> Column:
    return F.col(name).isNull()


def _blank(name: str) -> Column:
    # Only U+0020 is stripped: a tab or other whitespace is content.
    c = F.col(name)
    return c.isNotNull() & (F.trim(c) == F.lit(""))


def rules(types: list[str] | None = None) -> list[tuple[str, Column]]:
    """The validity rules in reporting order, as (name, broken) pairs."""
    accepted = list(types or TRANSACTION_TYPES)
    amount, step, type_ = F.col("amount"), F.col("step"), F.col("type")
    return [
        ("amount_null", _is_null("amount")),
        ("amount_not_positive", amount.isNotNull() & (amount <= 0)),
        ("step_null", _is_null("step")),
        ("step_negative", step.isNotNull() & (step < 0)),
        ("type_null", _is_null("type")),
        ("type_unknown", type_.isNotNull() & ~type_.isin(accepted)),
        ("nameorig_null", _is_null("nameorig")),
        ("nameorig_blank", _blank("nameorig")),
        ("namedest_null", _is_null("namedest")),
        ("namedest_blank", _blank("namedest")),
        ("oldbalanceorg_null", _is_null("oldbalanceorg")),
        ("newbalanceorig_null", _is_null("newbalanceorig")),
        ("oldbalancedest_null", _is_null("oldbalancedest")),
        ("newbalancedest_null", _is_null("newbalancedest")),
    ]


def is_valid(types: list[str] | None = None) -> Column:
    """True when the row passes every rule; never null.

    Written as positive comparisons so that Parquet can prune with the
    pushed-down ``IsNotNull``, ``>``, ``>=`` and ``IN`` filters.
    """
    accepted = list(types or TRANSACTION_TYPES)
    c = F.col
    parts = [
        c("amount").isNotNull() & (c("amount") > 0),
        c("step").isNotNull() & (c("step") >= 0),
        c("type").isNotNull() & c("type").isin(accepted),
        c("nameorig").isNotNull() & (F.trim(c("nameorig")) != F.lit("")),
        c("namedest").isNotNull() & (F.trim(c("namedest")) != F.lit("")),
        *[c(b).isNotNull() for b in ("oldbalanceorg", "newbalanceorig", "oldbalancedest", "newbalancedest")],
    ]
    return reduce(lambda a, b: a & b, parts)


def broken_rules(types: list[str] | None = None) -> Column:
    """Array of the names of all rules the row breaks, in rule order."""
    flagged = [F.when(broken, F.lit(name)) for name, broken in rules(types)]
    return F.filter(F.array(*flagged), lambda x: x.isNotNull())
