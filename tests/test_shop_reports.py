"""Reports on products, carts and sales against their SQL; purchase propensity against later behaviour."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from clickpulse.operators import propensity, shopping
from clickpulse.plans import shop_reports
from tests.conftest import raw_row
from tests.oracle import duck, same_multiset, spark_rows, sql_rows


def rounded(rows):
    return [tuple(round(v, 5) if isinstance(v, float) else v for v in row) for row in rows]


@pytest.mark.parametrize("name", sorted(shop_reports.shop_queries()))
def test_report_matches_its_sql(spark, data_root, name):
    for folder in (os.path.join(data_root, sub) for sub in ("sf0.001", "odd")):
        cols, rows = spark_rows(getattr(shop_reports, name)(spark, folder))
        want_cols, want = sql_rows(duck(folder), shop_reports.shop_queries()[name])
        assert cols == want_cols
        assert same_multiset(rounded(rows), rounded(want)), folder


def test_blocks_of_a_long_session_lose_no_pair(spark, raw_df, monkeypatch):
    rows = [raw_row("2021-06-07 01:00:00", 1, product_id=p) for p in range(40)] + [raw_row("2021-06-07 01:00:00", 2, product_id=p) for p in (3, 4)]
    whole = sorted(shopping.also_viewed_products(raw_df(rows), top=100).collect())
    assert len(whole) == 40 * 39
    monkeypatch.setattr(shopping, "PAIR_BLOCK", 6)
    assert sorted(shopping.also_viewed_products(raw_df(rows), top=100).collect()) == whole


def test_pairs_of_a_session_are_not_shuffled(spark, raw_df):
    report = shopping.also_viewed_products(raw_df([("2021-06-07 01:00:00", 1)]))
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "other_product_id" in plan
    assert not [line for line in plan.splitlines() if "Exchange" in line and "other_product_id" in line]


def test_scores_know_nothing_of_the_coming_week(spark, raw_df):
    rng, start = random.Random(6), dt.date(2021, 6, 29)
    rows = []
    for user in range(300):  # made up: every third user buys about every third day
        for day in range(35):
            if rng.random() < 0.4:
                kind = "purchase" if user % 3 == 0 and rng.random() < 0.4 else "view"
                rows.append(raw_row(f"{dt.date(2021, 6, 1) + dt.timedelta(day)} 01:00:00", user, event_type=kind))
    early = [r for r in rows if r[0] < "2021-06-29"]
    scores = [{r.user_id: round(r.score, 9) for r in propensity.purchase_propensity(raw_df(part), start).collect()} for part in (rows, early)]
    assert scores[0] == scores[1] and set(scores[0]) == {r[7] for r in early}
    buyers = [s for u, s in scores[0].items() if u % 3 == 0]
    others = [s for u, s in scores[0].items() if u % 3]
    assert sum(buyers) / len(buyers) > 0.5 > 0.2 > sum(others) / len(others)
    nobody = propensity.purchase_propensity(raw_df([("2021-06-07 01:00:00", 1)]), start)
    assert [tuple(r) for r in nobody.collect()] == [(1, 0.0)]
