"""Columns the transform adds to every published transaction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schema import AMOUNT_CATEGORY_BOUNDS, AMOUNT_CATEGORY_TOP, STEPS_PER_DAY


def balance_change(old: str, new: str) -> Column:
    """New minus old balance; decimal(18,2) operands give decimal(19,2)."""
    return F.col(new) - F.col(old)


def transaction_hour(step: str = "step") -> Column:
    """Hour of the simulated day, 0..23."""
    return (F.col(step) % F.lit(STEPS_PER_DAY)).cast("int")


def transaction_day(step: str = "step") -> Column:
    """Simulated day, counting from 0; step 24 is day 1 hour 0."""
    return F.floor(F.col(step) / F.lit(STEPS_PER_DAY)).cast("bigint")


def amount_category(
    amount: str = "amount",
    bounds: list[tuple[int, str]] | None = None,
    top: str = AMOUNT_CATEGORY_TOP,
) -> Column:
    """Label of the first bound the amount lies below, else the top label."""
    chosen = bounds or AMOUNT_CATEGORY_BOUNDS
    expr = None
    for bound, label in chosen:
        cond = F.col(amount) < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(top))


def enrichment_columns() -> dict[str, Column]:
    """The five added columns, in output order."""
    return {
        "balance_change_orig": balance_change("oldbalanceorg", "newbalanceorig"),
        "balance_change_dest": balance_change("oldbalancedest", "newbalancedest"),
        "transaction_hour": transaction_hour(),
        "transaction_day": transaction_day(),
        "amount_category": amount_category(),
    }
