"""Changes between published versions, and circles of payments, against plain versions of their rules."""

from __future__ import annotations

import itertools
import random

import pytest
from compare import tables

from ledgerline.operators.changes import row_changes
from ledgerline.operators.cycles import return_cycles
from ledgerline.plans.snapshot import publish_changes, publish_snapshot
from ledgerline.sources import catalog
from ledgerline.sources.tables import read_table, table_versions


def _plain_cycles(rows):
    """{(a, b, c): least hours} by trying all choices of three payments."""
    found = {}
    paid = {(src, dst, step) for step, src, dst in rows if src and dst and src != dst and step is not None}
    for (a, b, s1), (b2, c, s2) in itertools.product(paid, paid):
        if b2 == b and c != a and s1 <= s2:
            for src, dst, s3 in paid:
                if src == c and dst == a and s3 >= s2:
                    found[a, b, c] = min(found.get((a, b, c), s3 - s1), s3 - s1)
    return found


@pytest.mark.parametrize("seed", range(4))
def test_cycles_match_a_plain_search(spark, seed):
    draw = random.Random(seed)
    names = ["HUB", *"abcdefgh"]
    rows = [(draw.randint(0, 30), *draw.choices(names, weights=[8] + [1] * 8, k=2)) for _ in range(110)]
    rows += rows[:5] + [(None, "a", "b"), (3, None, "b"), (4, "a", None)]
    found = return_cycles(spark.createDataFrame(rows, "step int, nameorig string, namedest string")).collect()
    plain = _plain_cycles(rows)
    assert len(found) == len(plain) and {tuple(r)[:3]: r.hours for r in found} == plain


def test_no_payments_give_no_cycles(spark):
    assert return_cycles(spark.createDataFrame([], "step int, nameorig string, namedest string")).count() == 0


def test_changes_lead_from_the_older_to_the_newer_rows(spark):
    schema = "id long, name string, n int"
    older = [(1, "a", 1), (2, None, 2), (3, "c", None), (4, "d", 4), (5, None, None)]
    newer = [(1, "a", 1), (2, "", 2), (3, "c", None), (5, None, None), (6, None, None)]
    changes = [tuple(r) for r in row_changes(spark.createDataFrame(older, schema), spark.createDataFrame(newer, schema), "id").collect()]
    assert sorted(changes, key=str) == sorted(
        [("before", 2, None, 2), ("after", 2, "", 2), ("removed", 4, "d", 4), ("added", 6, None, None)], key=str
    )


def test_published_changes_follow_the_two_newest_versions(spark, workdir):
    landing = catalog.landing(spark, tables("sf0.001"))
    target, changes = f"{workdir}/snapshot", f"{workdir}/changes"
    with pytest.raises(ValueError):
        publish_changes(spark, target, changes)
    publish_snapshot(landing.where("id % 2 = 0"), target)
    publish_changes(spark, target, changes)
    first = read_table(spark, target).count()
    assert [tuple(r) for r in read_table(spark, changes).groupBy("change").count().collect()] == [("added", first)]
    publish_snapshot(landing.where("id % 3 = 0"), target)
    publish_changes(spark, target, changes)
    versions = [{r.id for r in spark.read.parquet(v).select("id").collect()} for v in table_versions(spark, target)]
    found = {kind: {r.id for r in read_table(spark, changes).where(f"change = '{kind}'").collect()} for kind in ("added", "removed")}
    assert found == {"added": versions[1] - versions[0], "removed": versions[0] - versions[1]}
