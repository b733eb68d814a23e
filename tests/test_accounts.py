"""Account jobs against plain versions of their rules, with one very busy account."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from compare import assert_same_rows, tables
from pyspark.sql import functions as F

from ledgerline.operators import accounts as account_ops
from ledgerline.operators import activity, loads, runs, transform
from ledgerline.plans import accounts, history, reports
from ledgerline.schema import DATA_COLUMNS, LANDING_SCHEMA

KINDS = ["TRANSFER", "CASH_OUT", "PAYMENT"]


def _rows(seed, count=400):
    """Made-up landing rows in which one payee receives half of all transactions."""
    draw = random.Random(seed)
    rows = []
    for i in range(1, count + 1):
        sender = draw.choice(["HUB", "A", "B", "C", "a"])
        receiver = "HUB" if draw.random() < 0.5 else draw.choice(["A", "B", "C", sender])
        money = [Decimal(draw.randint(0, 3)) for _ in range(4)]
        rows.append(
            (i, draw.randint(0, 60), draw.choice(KINDS), Decimal(draw.randint(1, 500)), sender, *money[:2], receiver, *money[2:],
             draw.randint(0, 1), 0, "b", dt.datetime(2025, 1, 1))
        )
    return rows


def _landing(spark, rows):
    return spark.createDataFrame(rows, LANDING_SCHEMA)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_account_jobs_match_their_sql(spark, scale):
    folder = tables(scale)
    assert_same_rows(accounts.transaction_features(spark, folder), folder, accounts.TRANSACTION_FEATURES_SQL)
    assert_same_rows(accounts.transfer_cash_outs(spark, folder), folder, accounts.TRANSFER_CASH_OUTS_SQL)
    assert_same_rows(accounts.account_balance_history(spark, folder), folder, accounts.ACCOUNT_BALANCE_HISTORY_SQL)
    assert_same_rows(history.run_overlaps(spark, folder), folder, history.RUN_OVERLAPS_SQL)
    assert_same_rows(history.load_freshness(spark, folder), folder, history.LOAD_FRESHNESS_SQL)


def test_features_match_a_plain_count(spark):
    rows = _rows(1)
    found = {r["id"]: tuple(r)[1:] for r in account_ops.transaction_features(transform.snapshot_rows(_landing(spark, rows))).collect()}
    for row in rows:
        sent = [r for r in rows if r[4] == row[4] and r[1] < row[1]]
        received = [r for r in rows if r[7] == row[7] and row[1] - 24 <= r[1] < row[1]]
        recent = [r for r in sent if r[1] >= row[1] - 24]
        assert found[row[0]] == (
            len(recent), sum(r[3] for r in recent), len(received), sum(r[3] for r in received),
            row[1] - max(r[1] for r in sent) if sent else None, any(r[7] == row[7] for r in sent),
        )


def test_later_rows_and_labels_never_change_features(spark):
    rows = _rows(2)
    cut = 30
    changed = [r if r[1] < cut else (*r[:3], r[3] + 1, "HUB", *r[5:10], 1 - r[10], *r[11:]) for r in rows]
    early, late = (
        {tuple(r) for r in account_ops.transaction_features(transform.snapshot_rows(_landing(spark, x)))
         .join(_landing(spark, rows).where(F.col("step") < cut).select("id"), "id").collect()}
        for x in (rows, changed)
    )
    assert early == late and early


def test_cash_outs_of_a_busy_account(spark):
    rows = _rows(3)
    found = {r["id"]: (r["cash_out_count"], r["cash_out_amount"], r["first_cash_out_step"])
             for r in account_ops.transfer_cash_outs(_landing(spark, rows)).collect()}
    want = {}
    for row in rows:
        after = [r for r in rows if r[2] == "CASH_OUT" and r[4] == row[7] and row[1] <= r[1] < row[1] + 24]
        if row[2] == "TRANSFER" and after:
            want[row[0]] = (len(after), sum(r[3] for r in after), min(r[1] for r in after))
    assert found == want


def test_balance_periods_answer_every_hour(spark):
    rows = _rows(4)
    periods = account_ops.balance_history(transform.snapshot_rows(_landing(spark, rows))).cache()
    readings = defaultdict(dict)
    for row in sorted(rows):
        readings[row[4]][row[1]] = row[6]
        readings[row[7]][row[1]] = row[9]
    for step in (0, 17, 59, 200):
        want = {a: by[max(s for s in by if s <= step)] for a, by in readings.items() if min(by) <= step}
        assert {r["account"]: r["balance"] for r in account_ops.balances_at(periods, step).collect()} == want
    by_account = defaultdict(list)
    for r in periods.orderBy("from_step").collect():
        by_account[r["account"]].append(r)
    for own in by_account.values():
        assert [a["to_step"] for a in own] == [*(b["from_step"] for b in own[1:]), None]
        assert all(a["balance"] != b["balance"] for a, b in zip(own, own[1:]))


def test_overlaps_of_runs_without_length(spark):
    def at(minute):
        return dt.datetime(2025, 1, 1, 0, minute)

    draw = random.Random(5)
    timed = [(str(i), draw.choice(["full", "incremental"]), "success", at(s), at(s + draw.choice([0, 0, 1, 5])))
             for i, s in enumerate(draw.choices(range(20), k=80))]
    rows = timed + [("x", "full", "running", at(1), None), ("y", "full", "success", at(9), at(3))]
    state = spark.createDataFrame(rows, "id string, job_type string, status string, started_at timestamp_ntz, finished_at timestamp_ntz")
    found = {r["id"]: (r["overlapping_runs"], r["overlapping_same_type"]) for r in runs.run_overlaps(state).collect()}
    want = {}
    for a in timed:
        others = [b for b in timed if a[0] != b[0] and a[3] < b[4] and b[3] < a[4]]
        want[a[0]] = (len(others), sum(b[1] == a[1] for b in others))
    assert found == want


def test_coverage_counts_both_ways(spark):
    rows = _rows(6, 40)
    exported = _landing(spark, rows + rows[:5]).select(*DATA_COLUMNS, F.concat(F.lit("f"), F.col("id") % 3).alias("source_file"))
    landing = _landing(spark, rows[2:] + rows[30:] + rows[30:])
    found = loads.load_coverage(exported, landing)
    assert found.agg(F.sum("missing_rows")).first()[0] == 45 - 58
    counts = {tuple(r[c] for c in DATA_COLUMNS): (r["export_rows"], r["landing_rows"], r["missing_rows"]) for r in found.collect()}
    assert counts == {
        **{r[1:12]: (2, 0, 2) for r in rows[:2]},
        **{r[1:12]: (2, 1, 1) for r in rows[2:5]},
        **{r[1:12]: (1, 3, -2) for r in rows[30:]},
    }


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_statements_and_limits_match_their_sql(spark, scale):
    folder = tables(scale)
    assert_same_rows(accounts.account_statements(spark, folder), folder, accounts.ACCOUNT_STATEMENTS_SQL)
    assert_same_rows(reports.flag_limit_backtest(spark, folder), folder, reports.FLAG_LIMIT_BACKTEST_SQL)


def test_statements_add_up_over_hours_and_ranges_of_ids(spark, monkeypatch):
    monkeypatch.setattr(account_ops, "_IDS_PER_GROUP", 7)
    rows = _rows(6)
    entries = defaultdict(list)
    for row in rows:
        entries[row[4]].append((row[1], row[0], 0, row[6] - row[5]))
        entries[row[7]].append((row[1], row[0], 1, row[9] - row[8]))
    plain = set()
    for account, own in entries.items():
        total = Decimal(0)
        for place, (_, row_id, side, change) in enumerate(sorted(own), start=1):
            total += change
            plain.add((account, place, row_id, ("out", "in")[side], total))
    found = account_ops.account_statements(transform.snapshot_rows(_landing(spark, rows)))
    assert {tuple(r) for r in found.select("account", "entry_no", "id", "side", "running_change").collect()} == plain


def test_active_accounts_are_close_however_loads_arrive(spark, workdir):
    draw = random.Random(7)
    rows = [(draw.choice([0, 3, 9, 40]), f"A{draw.randint(1, 3000)}") for _ in range(9000)]
    frame = spark.createDataFrame(rows, "transaction_day int, nameorig string")
    for part in (2, 0, 1, 1):  # one load comes twice
        activity.add_daily_senders(frame.where(F.crc32("nameorig") % 3 == part), f"{workdir}/days")
    found = {r[0]: tuple(r)[1:] for r in activity.active_accounts(spark, f"{workdir}/days").collect()}
    assert set(found) == {0, 3, 9, 40}
    for day, estimates in found.items():
        for span, estimate in zip((7, 30), estimates):
            exact = len({name for d, name in rows if day - span < d <= day})
            assert abs(estimate - exact) <= 0.05 * exact
    activity.merge_daily_senders(spark, f"{workdir}/days")
    assert {r[0]: tuple(r)[1:] for r in activity.active_accounts(spark, f"{workdir}/days").collect()} == found


def test_load_freshness_matches_a_plain_search(spark):
    draw = random.Random(5)

    def time():
        return draw.choice([None, *(dt.datetime(2025, 1, 1) + dt.timedelta(hours=6 * draw.randint(0, 12), microseconds=m) for m in (0, 1))])

    states = [(f"r{i}", draw.choice(["full", "full", "incremental"]), draw.choice(["success", "success", "failed"]), time(), time()) for i in range(60)]
    batches = [(None if i == 0 else f"b{i}", time()) for i in range(25)]
    landing = spark.createDataFrame(batches * 2, "batch_id string, loaded_at timestamp_ntz")
    runs_table = spark.createDataFrame(states, "id string, job_type string, status string, started_at timestamp_ntz, finished_at timestamp_ntz")
    published = [(f, i, s) for i, kind, status, s, f in states if (kind, status) == ("full", "success") and s and f and s <= f]
    expected = set()
    for batch, loaded in batches:
        finished, run, _ = min(((f, i, s) for f, i, s in published if loaded and s >= loaded), default=(None, None, None))
        expected.add((batch, loaded, finished, run, int((finished - loaded).total_seconds()) if run else None))
    found = [tuple(r) for r in loads.load_freshness(landing, runs_table).collect()]
    assert len(found) == len(expected) and set(found) == expected
