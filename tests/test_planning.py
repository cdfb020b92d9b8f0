"""Pacing, contact limits, behaviour segments and the forecast, against plain Python over the tables."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from campaignlens.operators.behaviour import behaviour_segments
from campaignlens.operators.contact_limits import plan_contact_limits
from campaignlens.operators.forecast import purchase_forecast
from campaignlens.plans import planning
from test_sales_history import current, day, rows

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


@FOLDERS
def test_pacing(spark, data_dir, folder):
    plan, revisions, clicks, sales = (rows(spark, data_dir, folder, t) for t in (
        "campaigns", "plan_revisions", "campaign_touches", "campaign_transactions"))
    sold = [(r[2], day(r[3]), r[7] or 0) for r in current(sales).values() if day(r[3])]
    by_campaign = defaultdict(set)
    for row in plan:
        by_campaign[row[0]].add(row)

    def in_force(campaign, first, field, until):
        found = [(r[1], r[6], r[field]) for r in revisions if r[0] == campaign and r[field] is not None and r[1].date() <= until]
        return max(found)[2] if found else first

    expected = {}
    for campaign, found in by_campaign.items():
        (_, _, _, start, end, budget, _, _, target), *others = found
        start, end = day(start), day(in_force(campaign, end, 5, date.max))
        if others or not start or not end or end < start:
            continue
        touched = [c[2].date() for c in set(clicks) if c[1] == campaign]
        earned = [(d, net) for c, d, net in sold if c == campaign]
        for i in range((end - start).days + 8):
            now = start + timedelta(i)
            net, spent = sum(n for d, n in earned if d <= now), in_force(campaign, budget, 2, now)
            expected[campaign, now] = (sum(d <= now for d in touched), sum(d <= now for d, _ in earned), net, spent,
                                       net / spent if spent else None, in_force(campaign, target, 4, now))
    found = {tuple(r)[:2]: tuple(r)[2:] for r in planning.campaign_pacing(spark, f"{data_dir}/{folder}").collect()}
    assert found.keys() == expected.keys() and found
    for key, values in expected.items():
        assert found[key] == pytest.approx(values, abs=1e-6), key


@FOLDERS
def test_contact_limits(spark, data_dir, folder):
    starts, planned = defaultdict(set), defaultdict(set)
    for row in rows(spark, data_dir, folder, "campaigns"):
        starts[row[0].strip().upper()].add(day(row[3]))
    for row in rows(spark, data_dir, folder, "campaign_events"):
        if row[0] is not None:
            campaign = row[1].strip().upper()
            sent = min(starts[campaign]) if len(starts[campaign]) == 1 else None
            planned[row[0].strip().upper()].add((sent or date.max, campaign))
    expected = set()
    for customer, sends in planned.items():
        kept = []
        for sent, campaign in sorted(sends):
            if sent == date.max:
                expected.add((campaign, customer, None, "undated"))
                continue
            decision = "kept" if sum((sent - k).days < 60 for k in kept) < 2 else "held"
            kept += [sent] * (decision == "kept")
            expected.add((campaign, customer, sent, decision))
    found = [tuple(r) for r in planning.plan_contact_limits(spark, f"{data_dir}/{folder}").collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_contact_limit_edges(spark):
    plan = spark.createDataFrame([("a", "2025-01-01"), ("b", "2025-01-01"), ("c", "2025-03-01"), ("d", "2025-03-02"), ("e", "soon")],
                                 "campaign_id string, start_date string")
    events = spark.createDataFrame([("x", c) for c in ("a", " A", "b", "c", "d", "e", "f")], "customer_id string, campaign_id string")
    found = {r["campaign_id"]: r["decision"] for r in plan_contact_limits(events, plan).collect()}
    assert found == {"A": "kept", "B": "kept", "C": "held", "D": "kept", "E": "undated", "F": "undated"}
    one = {r["campaign_id"]: r["decision"] for r in plan_contact_limits(events, plan, sends=1, days=60).collect()}
    assert one == {"A": "kept", "B": "held", "C": "held", "D": "kept", "E": "undated", "F": "undated"}
    assert plan_contact_limits(events.limit(0), plan).isEmpty()


def spread(features, labels):
    means = np.array([features[labels == i].mean(axis=0) for i in np.unique(labels)])
    away = ((features[:, None] - means) ** 2).sum(axis=2)
    return away, away[np.arange(len(features)), np.searchsorted(np.unique(labels), labels)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_behaviour_segments(spark, data_dir, folder):
    customers, events, sales = (spark.read.parquet(f"{data_dir}/{folder}/{t}.parquet")
                                for t in ("customers", "campaign_events", "campaign_transactions"))
    found = planning.behaviour_segments(spark, f"{data_dir}/{folder}").toPandas().sort_values("customer_id", ignore_index=True)
    received, clicked, sold = defaultdict(set), defaultdict(set), defaultdict(list)
    for r in events.collect():
        received[r.customer_id].add(r.campaign_id)
        if r.clicked:
            clicked[r.customer_id].add(r.campaign_id)
    for r in sales.collect():
        sold[r.customer_id].append((r.transaction_id, r.net_amount or 0))
    ids = sorted({r.customer_id for r in customers.collect()})
    facts = np.array([(len(received[i]), len(clicked[i]), len({t for t, _ in sold[i]}), sum(n for _, n in sold[i])) for i in ids])
    columns = ["received", "clicked", "transactions", "net_revenue"]
    assert found["customer_id"].tolist() == ids
    assert np.allclose(found[columns], facts, atol=0.005)

    logs = np.log1p(np.maximum(facts, 0))
    features = (logs - logs.mean(axis=0)) / np.where(logs.std(axis=0), logs.std(axis=0), 1)
    away, own = spread(features, found["segment"].to_numpy())
    assert (own > away.min(axis=1) + 1e-3).mean() <= 0.001
    draw, best = np.random.default_rng(3), np.inf
    for _ in range(10):
        centres = features[draw.choice(len(features), 4, replace=False)]
        for _ in range(30):
            labels = ((features[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([features[labels == i].mean(axis=0) if (labels == i).any() else centres[i] for i in range(4)])
        best = min(best, spread(features, labels)[1].sum())
    assert own.sum() <= 1.2 * best
    means = found.groupby("segment")["net_revenue"].mean()
    assert means.index.tolist() == [1, 2, 3, 4] and means.is_monotonic_decreasing
    assert found.groupby(columns)["segment"].nunique().max() == 1
    again = behaviour_segments(*[t.repartition(5).orderBy(F.rand(1)) for t in (customers, events, sales)]).toPandas()
    assert again.sort_values("customer_id", ignore_index=True)["segment"].equals(found["segment"])


def test_few_customers_fill_the_segments(spark):
    customers = spark.createDataFrame([(c,) for c in "abcde"], "customer_id string")
    events = spark.createDataFrame([("b", "1", True), ("c", "1", False), ("d", "1", None), ("d", "2", True)],
                                   "customer_id string, campaign_id string, clicked boolean")
    sales = spark.createDataFrame([], "customer_id string, transaction_id string, net_amount double")
    found = {r["customer_id"]: r["segment"] for r in behaviour_segments(customers, events, sales).collect()}
    assert set(found.values()) == {1, 2, 3, 4} and found["a"] == found["e"]
    alike = behaviour_segments(customers, events.limit(0), sales).collect()
    assert {r["segment"] for r in alike} == {1}
    assert behaviour_segments(customers.limit(0), events, sales).isEmpty()


def test_forecast_ranks_buyers(spark, data_dir):
    cutoff, end = date(2026, 3, 1), date(2026, 3, 31)
    found = planning.purchase_forecast(spark, f"{data_dir}/sf0.1").toPandas()
    spent = defaultdict(float)
    for r in spark.read.parquet(f"{data_dir}/sf0.1/campaign_transactions.parquet").collect():
        if (sold := day(r.transaction_date)) and cutoff <= sold < end:
            spent[r.customer_id] += r.net_amount or 0
    assert found["customer_id"].is_unique and found["buy_probability"].between(0, 1).all() and found.notna().all().all()
    bought = found["customer_id"].isin(spent.keys())
    ranks, buyers = found["buy_probability"].rank(), int(bought.sum())
    assert buyers >= 1000
    assert (ranks[bought].sum() - buyers * (buyers + 1) / 2) / (buyers * (len(found) - buyers)) >= 0.7
    top = found.sort_values(["expected_revenue", "customer_id"], ascending=[False, True])["customer_id"][:len(found) // 10]
    assert sum(spent.get(c, 0) for c in top) >= 0.4 * sum(spent[c] for c in found["customer_id"][bought])
    assert found["buy_probability"].sum() == pytest.approx(buyers, rel=0.3)


@FOLDERS
def test_forecast_knows_nothing_later(spark, data_dir, folder):
    cutoff = date(2026, 3, 1)
    customers, campaigns, clicks, sales = (spark.read.parquet(f"{data_dir}/{folder}/{t}.parquet") for t in (
        "customers", "campaigns", "campaign_touches", "campaign_transactions"))
    known = F.lit(datetime(2026, 3, 1)).cast("timestamp_ntz")
    whole = {tuple(r) for r in purchase_forecast(customers, campaigns, clicks, sales, cutoff).collect()}
    earlier = {r[0]: r[1:] for r in purchase_forecast(
        customers, campaigns, clicks.where(F.col("touched_at") < known), sales.where(F.col("exported_at") < known).orderBy(F.rand(2)), cutoff).collect()}
    assert len(whole) == len(earlier) == customers.select("customer_id").distinct().count()
    assert all(earlier[c] == pytest.approx((p, e), rel=1e-9) for c, p, e in whole)
    nothing = purchase_forecast(customers, campaigns, clicks.limit(0), sales.limit(0), cutoff).collect()
    assert len(nothing) == len(whole) and {r[1:] for r in nothing} == {(0.0, 0.0)}
