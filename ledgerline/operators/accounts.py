"""What happens around an account in time: features, cash-outs after transfers, balance periods.

Rows are first summed per account and hour. An account then has at most one row
per hour of the covered period, however many transactions it makes, so windows
along an account's hours stay small even for a payee with a tenth of all rows.
Results return to the transactions by a join on account and hour, which spreads
a busy account over as many keys as it has hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.schema import STEPS_PER_DAY

TOTAL = "decimal(28,2)"


def _hours(first: int, last: int):
    """The hours from ``first`` to ``last`` of the same account, relative to each row's."""
    return Window.partitionBy("account").orderBy("step").rangeBetween(first, last)


def _or_zero(value: Column, kind: str) -> Column:
    return F.coalesce(value, F.lit(0)).cast(kind)


def _recent(snapshot: DataFrame, account: str, prefix: str, hours: int) -> DataFrame:
    """(account, step, count, amount, hours since the last row) before each hour the account has rows in."""
    hourly = snapshot.groupBy(F.col(account).alias("account"), "step").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("money")
    )
    before = _hours(-hours, -1)
    return hourly.select(
        F.col("account").alias(account),
        "step",
        _or_zero(F.sum("rows").over(before), "bigint").alias(f"{prefix}_count"),
        _or_zero(F.sum("money").over(before), TOTAL).alias(f"{prefix}_amount"),
        (F.col("step") - F.lag("step").over(Window.partitionBy("account").orderBy("step"))).alias(f"hours_since_{prefix}"),
    )


def transaction_features(snapshot: DataFrame, hours: int = STEPS_PER_DAY) -> DataFrame:
    """What was known about both accounts before each transaction's hour.

    ``sent_*`` sums what its sender sent in the ``hours`` hours before,
    ``received_*`` what its receiver received; ``hours_since_sent`` goes back to
    the sender's last earlier hour with a transaction, and ``known_pair`` tells
    whether the sender had paid the receiver before. Nothing of the same or a
    later hour, and no fraud label, enters a row's values.
    """
    rows = snapshot.select("id", "step", "nameorig", "namedest")
    first_paid = snapshot.groupBy("nameorig", "namedest").agg(F.min("step").alias("first_paid"))
    sent = _recent(snapshot, "nameorig", "sent", hours)
    received = _recent(snapshot, "namedest", "received", hours).drop("hours_since_received")
    return (
        rows.join(sent, ["nameorig", "step"])
        .join(received, ["namedest", "step"])
        .join(first_paid, ["nameorig", "namedest"])
        .select(
            "id",
            "sent_count",
            "sent_amount",
            "received_count",
            "received_amount",
            "hours_since_sent",
            (F.col("first_paid") < F.col("step")).alias("known_pair"),
        )
    )


def transfer_cash_outs(valid: DataFrame, hours: int = STEPS_PER_DAY) -> DataFrame:
    """Transfers whose receiver cashes out in the same hour or the ``hours - 1`` after it.

    The order within an hour is unknown, so all cash-outs of the transfer's
    hour count. Each cash-out counts for every transfer it follows.
    """
    is_cash_out = F.col("type") == "CASH_OUT"
    moves = valid.where(F.col("type").isin("TRANSFER", "CASH_OUT"))
    hourly = moves.groupBy(F.when(is_cash_out, F.col("nameorig")).otherwise(F.col("namedest")).alias("account"), "step").agg(
        F.count_if(is_cash_out).alias("rows"),
        F.sum(F.when(is_cash_out, F.col("amount"))).alias("money"),
        F.count_if(~is_cash_out).alias("transfers"),
    )
    after = _hours(0, hours - 1)
    followed = (
        hourly.select(
            F.col("account").alias("namedest"),
            "step",
            "transfers",
            F.sum("rows").over(after).cast("bigint").alias("cash_out_count"),
            F.sum("money").over(after).cast(TOTAL).alias("cash_out_amount"),
            F.min(F.when(F.col("rows") > 0, F.col("step"))).over(after).alias("first_cash_out_step"),
        )
        .where("transfers > 0 and cash_out_count > 0")
        .drop("transfers")
    )
    transfers = valid.where(F.col("type") == "TRANSFER").select("id", "step", "nameorig", "namedest", "amount", "isfraud")
    return transfers.join(followed, ["namedest", "step"]).select(
        *transfers.columns, "cash_out_count", "cash_out_amount", "first_cash_out_step"
    )


def balance_history(snapshot: DataFrame) -> DataFrame:
    """(account, from_step, to_step, balance): the periods in which each account's balance stayed the same.

    An account's balance in an hour is the one after its last transaction in
    it, by id; a transaction of an account with itself counts on the receiving
    side. Periods end where the next begins, the last is open (null).
    """
    # Ids are doubled so that the receiving side of a row comes after its sending side.
    readings = snapshot.select(
        "step",
        F.explode(
            F.array(
                F.struct(F.col("nameorig").alias("account"), (F.col("id") * 2).alias("place"), F.col("newbalanceorig").alias("balance")),
                F.struct(F.col("namedest").alias("account"), (F.col("id") * 2 + 1).alias("place"), F.col("newbalancedest").alias("balance")),
            )
        ).alias("reading"),
    ).select("step", "reading.*")
    hourly = readings.groupBy("account", "step").agg(F.max_by("balance", "place").alias("balance"))
    along = Window.partitionBy("account").orderBy("step")
    return (
        hourly.withColumn("before", F.lag("balance").over(along))
        .where(~F.col("balance").eqNullSafe(F.col("before")))
        .select("account", F.col("step").alias("from_step"), F.lead("step").over(along).alias("to_step"), "balance")
    )


def balances_at(history: DataFrame, step: int) -> DataFrame:
    """(account, balance) in the hour ``step``, for accounts with a transaction by then."""
    return history.where((F.col("from_step") <= step) & (F.col("to_step").isNull() | (F.col("to_step") > step))).select(
        "account", "balance"
    )


#: Rows of an account and hour are numbered in groups of ids of this size, so that no group outgrows a task.
_IDS_PER_GROUP = 1 << 20


def account_statements(snapshot: DataFrame) -> DataFrame:
    """Every account's transactions in order, numbered from 1, with the running sum of its balance changes.

    A transaction is an 'out' entry of its sender and an 'in' entry of its
    receiver, in this order if they are the same account; entries are ordered by
    step and id. Places and sums are first taken within an hour and a range of
    ids, and what came before is added from one summary row for each of these.
    """
    sides = F.array(
        *(
            F.struct(F.col(own).alias("account"), F.lit(side).alias("side"), F.col(other).alias("counterparty"), F.col(change).alias("change"))
            for own, side, other, change in (
                ("nameorig", "out", "namedest", "balance_change_orig"), ("namedest", "in", "nameorig", "balance_change_dest")
            )
        )
    )
    entries = snapshot.select("id", "step", "type", "amount", F.inline(sides)).withColumn("ids", F.floor(F.col("id") / _IDS_PER_GROUP))
    group = ["account", "step", "ids"]
    sums = entries.groupBy(*group).agg(F.count(F.lit(1)).alias("entries"), F.sum("change").alias("total"))
    earlier = Window.partitionBy("account").orderBy("step", "ids").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(
        *group,
        _or_zero(F.sum("entries").over(earlier), "bigint").alias("entries_before"),
        _or_zero(F.sum("total").over(earlier), "decimal(29,2)").alias("change_before"),
    )
    so_far = Window.partitionBy(*group).orderBy("id", F.desc("side")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = entries.withColumns({"place": F.row_number().over(so_far), "changed": F.sum("change").over(so_far)})
    return numbered.join(before, group).select(
        "account",
        (F.col("entries_before") + F.col("place")).alias("entry_no"),
        *("id", "step", "type", "amount", "side", "counterparty", "change"),
        (F.col("change_before") + F.col("changed")).cast("decimal(29,2)").alias("running_change"),
    )
