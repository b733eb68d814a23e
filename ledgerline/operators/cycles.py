"""Money that returns to its sender over two other accounts, in time order.

Three accounts that pay each other in a circle form a triangle of links. Every
link is followed from its account with fewer neighbours to the one with more.
From no account, however busy, do more than about the root of twice the number
of links lead on, so the pairs of links to close stay few where a payee takes
part in a tenth of all transfers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.bounded import materialize


def _links(transfers: DataFrame) -> DataFrame:
    """(src, dst, steps): who paid whom, and in which hours, between accounts that both send and receive."""
    paid = transfers.where("nameorig <> namedest").select(F.col("nameorig").alias("src"), F.col("namedest").alias("dst"), "step")
    links = paid.groupBy("src", "dst").agg(F.collect_set("step").alias("steps"))
    senders = links.select(F.col("src").alias("dst")).distinct()
    receivers = links.select(F.col("dst").alias("src")).distinct()
    return links.join(senders, "dst", "left_semi").join(receivers, "src", "left_semi").select("src", "dst", "steps")


def _outward(links: DataFrame) -> DataFrame:
    """(near, far, weight, paid, repaid): each two linked accounts once, the one with fewer neighbours first.

    ``weight`` orders the far accounts; ``paid`` tells whether near paid far, ``repaid`` the reverse.
    """
    forward = F.col("src") < F.col("dst")
    pairs = links.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).agg(
        F.bool_or(forward).alias("a_paid"), F.bool_or(~forward).alias("b_paid")
    )
    neighbours = pairs.select(F.explode(F.array("a", "b")).alias("account")).groupBy("account").agg(F.count(F.lit(1)).alias("n"))
    for side in "ab":
        pairs = pairs.join(neighbours.select(F.col("account").alias(side), F.struct("n", "account").alias(f"{side}_weight")), side)
    fields = ("near", "far", "weight", "paid", "repaid")

    def view(*columns: str) -> Column:
        return F.struct(*(F.col(c).alias(field) for c, field in zip(columns, fields)))

    a_first = view("a", "b", "b_weight", "a_paid", "b_paid")
    b_first = view("b", "a", "a_weight", "b_paid", "a_paid")
    return pairs.select(F.when(F.col("a_weight") < F.col("b_weight"), a_first).otherwise(b_first).alias("link")).select("link.*")


def _rings(links: DataFrame) -> DataFrame:
    """(a, b, c): accounts of which a paid b, b paid c and c paid a; every ring once."""
    outward = materialize(_outward(links))
    one, two = (outward.select("near", *(F.col(c).alias(f"{s}_{c}") for c in ("far", "weight", "paid", "repaid"))) for s in ("one", "two"))
    closing = outward.select(F.col("near").alias("one_far"), F.col("far").alias("two_far"), "paid", "repaid")
    through_one = F.col("one_paid") & F.col("two_repaid")
    through_two = F.col("two_paid") & F.col("one_repaid")
    open_ends = one.join(two, "near").where((F.col("one_weight") < F.col("two_weight")) & (through_one | through_two))

    def ring(a: str, b: str, c: str) -> Column:
        return F.struct(F.col(a).alias("a"), F.col(b).alias("b"), F.col(c).alias("c"))

    either = F.array(
        F.when(through_one & F.col("paid"), ring("near", "one_far", "two_far")),
        F.when(through_two & F.col("repaid"), ring("near", "two_far", "one_far")),
    )
    return open_ends.join(closing, ["one_far", "two_far"]).select(F.explode(F.array_compact(either)).alias("ring")).select("ring.*")


def _least_hours(first: str, second: str, third: str) -> Column:
    """Least time from a first to a third step with a second between them, or null."""

    def around(at: Column) -> Column:
        after = F.array_min(F.filter(third, lambda step: step >= at))
        return after - F.array_max(F.filter(first, lambda step: step <= at))

    return F.array_min(F.transform(second, around))


def return_cycles(transfers: DataFrame) -> DataFrame:
    """(account_1, account_2, account_3, hours): money that went from 1 to 2, on to 3 and back to 1.

    ``transfers`` needs ``step``, ``nameorig`` and ``namedest``. The three steps
    must not decrease; the order within an hour is unknown, so payments of the
    same hour count in any order. ``hours`` is the least time a full circle
    took. A circle is listed for each account it can start from. Rows without a
    sender, receiver or step take no part.
    """
    links = materialize(_links(transfers.where("step is not null")))
    rings = _rings(links)
    for src, dst in ("ab", "bc", "ca"):
        rings = rings.join(links.select(F.col("src").alias(src), F.col("dst").alias(dst), F.col("steps").alias(src + dst)), [src, dst])
    starts = F.array(
        *(
            F.struct(
                F.col(x).alias("account_1"), F.col(y).alias("account_2"), F.col(z).alias("account_3"),
                _least_hours(x + y, y + z, z + x).cast("int").alias("hours"),
            )
            for x, y, z in ("abc", "bca", "cab")
        )
    )
    return rings.select(F.explode(starts).alias("circle")).select("circle.*").where("hours is not null")
