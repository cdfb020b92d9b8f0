"""Credit by clicks, figures as reported and the account of all rows, against plain Python over the tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import date

import pytest

from campaignlens.operators.click_paths import removal_effects
from campaignlens.plans import analysis

CHANNELS = {c.lower(): c for c in ("Email", "Paid Social", "SMS", "Push", "Paid Search")}


def rows(spark, data_dir, folder, table):
    return [tuple(r) for r in spark.read.parquet(f"{data_dir}/{folder}/{table}.parquet").collect()]


def day(text):
    if found := re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})", (text or "").strip(), re.ASCII):
        try:
            return date(*map(int, found.groups()))
        except ValueError:
            pass
    return None


def current(sales):
    """The latest export of each id in distinct rows (id first, export time last); none where latest rows differ."""
    by_id = defaultdict(list)
    for row in set(sales):
        by_id[row[0]].append(row)
    latest = {i: [r for r in found if r[8] == max(x[8] for x in found)] for i, found in by_id.items()}
    return {i: found[0] for i, found in latest.items() if len(found) == 1}


def close(found, expected):
    found = {tuple(r)[:len(next(iter(expected)))]: tuple(r)[len(next(iter(expected))):] for r in found}
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert found[key] == pytest.approx(values, abs=0.005), key


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_credit_by_click_order(spark, data_dir, folder):
    clicks, sales = (rows(spark, data_dir, folder, t) for t in ("campaign_touches", "campaign_transactions"))
    by_customer = defaultdict(list)
    for customer, campaign, at in set(clicks):
        if customer is not None:
            by_customer[customer].append((at, campaign))
    expected = {(c,): [0, 0, 0, 0] for c in {r[1] for r in clicks} | {r[2] for r in sales}}
    for _, customer, campaign, text, _, _, _, net, _ in current(sales).values():
        sold, net = day(text), net or 0
        before = sorted(c for c in by_customer[customer] if sold and c[0].date() <= sold) or [(None, campaign)]
        expected[campaign,][0] += net
        expected[before[0][1],][1] += net
        expected[before[-1][1],][2] += net
        for _, clicked in before:
            expected[clicked,][3] += net / len(before)
    found = analysis.touch_order_attribution(spark, f"{data_dir}/{folder}").collect()
    close(found, expected)
    totals = [sum(r[i] for r in found) for i in range(1, 5)]
    assert totals == pytest.approx([totals[0]] * 4, abs=0.01) and totals[0] > 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_revenue_as_it_was_reported(spark, data_dir, folder):
    sales = rows(spark, data_dir, folder, "campaign_transactions")
    expected = {}
    for month in {r[8].date().replace(day=1) for r in sales}:
        for row in current([r for r in sales if r[8].date().replace(day=1) <= month]).values():
            sold = day(row[3])
            total = expected.setdefault((month, sold and sold.replace(day=1)), [0, 0])
            total[0] += 1
            total[1] += row[7] or 0
    close(analysis.revenue_as_reported(spark, f"{data_dir}/{folder}").collect(), expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_sales_row_is_accounted_for(spark, data_dir, folder):
    sales, plan = (rows(spark, data_dir, folder, t) for t in ("campaign_transactions", "campaigns"))
    versions = Counter(r[0] for r in set(plan))
    kept, times = current(sales), defaultdict(list)
    for row in set(sales):
        times[row[0]].append(row)
    expected = {(o,): [0, 0] for o in ("repeated", "conflicting", "superseded", "unknown_campaign", "ambiguous_campaign",
                                       "reported")}
    for row, copies in Counter(sales).items():
        outcome = ("conflicting" if row[0] not in kept else "superseded" if kept[row[0]] != row else
                   ["unknown_campaign", "reported", "ambiguous_campaign"][min(versions[row[2]], 2)])
        for name, n in (("repeated", copies - 1), (outcome, 1)):
            expected[name,][0] += n
            expected[name,][1] += n * (row[7] or 0)
    found = analysis.revenue_reconciliation(spark, f"{data_dir}/{folder}").collect()
    close(found, expected)
    assert sum(r["rows"] for r in found) == len(sales)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_channels_on_the_way_to_a_sale(spark, data_dir, folder):
    clicks, plan, sales = (rows(spark, data_dir, folder, t) for t in ("campaign_touches", "campaigns", "campaign_transactions"))
    channels = defaultdict(set)
    for row in plan:
        channels[row[0]].add(CHANNELS.get((row[2] or "").strip().lower()))
    bought = {}
    for row in sales:
        if sold := day(row[3]):
            bought[row[1]] = min(sold, bought.get(row[1], sold))
    paths = defaultdict(list)
    for customer, campaign, at in sorted((c for c in set(clicks) if c[0] is not None), key=lambda c: (c[2], c[1])):
        if at.date() <= bought.get(customer, date.max):
            named = channels[campaign]
            paths[customer].append(next(iter(named)) if len(named) == 1 else None)
    steps = Counter()
    for customer, path in paths.items():
        states = ["start", *(("channel", c) for c in path), "sale" if customer in bought else "loss"]
        steps.update(zip(states, states[1:]))
    leaving = Counter()
    for (a, _), n in steps.items():
        leaving[a] += n

    def sale_chance(lost):
        """Follow the chain from the start until almost nothing is still under way."""
        under_way, sold = {"start": 1.0}, 0.0
        for _ in range(2000):
            after = Counter()
            for (a, b), n in steps.items():
                if b != lost:
                    after[b] += under_way.get(a, 0) * n / leaving[a]
            sold += after.pop("sale", 0)
            after.pop("loss", None)
            under_way = after
        return sold

    names = {c for path in paths.values() for c in path}
    effects = {c: 1 - sale_chance(("channel", c)) / sale_chance(None) for c in names}
    found = analysis.channel_removal_effect(spark, f"{data_dir}/{folder}").collect()
    assert len(found) == len(names) > 4
    for r in found:
        assert r["paths"] == sum(r["channel"] in path for path in paths.values())
        assert (r["removal_effect"], r["credit"]) == pytest.approx(
            (effects[r["channel"]], effects[r["channel"]] / sum(effects.values())))


def test_removal_effects_by_hand():
    a, b = ("channel", "A"), ("channel", "B")
    # Two of four customers click A and buy, one clicks A then B and buys, one clicks B and leaves.
    found = removal_effects({("start", a): 3, ("start", b): 1, (a, "sale"): 2, (a, b): 1, (b, "sale"): 1, (b, "loss"): 1})
    whole = 3 / 4 * (2 / 3 + 1 / 3 * 1 / 2) + 1 / 4 * 1 / 2
    effects = 1 - (1 / 4 * 1 / 2) / whole, 1 - (3 / 4 * 2 / 3) / whole
    assert found["A"] == pytest.approx((effects[0], effects[0] / sum(effects)))
    assert found["B"] == pytest.approx((effects[1], effects[1] / sum(effects)))
    assert removal_effects({("start", a): 1, (a, "loss"): 1}) == {"A": (None, None)} and removal_effects({}) == {}
