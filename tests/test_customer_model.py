"""Second-wave audiences and the data model, against plain Python over the tables and made-up rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from campaignlens.operators.audiences import second_wave_audiences
from campaignlens.plans import analysis
from test_sales_history import CHANNELS, current, rows

SEGMENTS = {s.lower(): s for s in ("Active", "New", "At Risk", "High Value")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_second_wave_holds_new_customers_only(spark, data_dir, folder):
    customers, plan, events = (rows(spark, data_dir, folder, t) for t in ("customers", "campaigns", "campaign_events"))
    by_segment, segments, first = defaultdict(set), defaultdict(set), defaultdict(set)
    for customer, segment, _ in customers:
        by_segment[segment].add(customer)
    for row in plan:
        segments[row[0]].add(row[6])
    for customer, campaign, *_ in events:
        if customer is not None and campaign in segments:
            first[campaign].add(customer)
    found = [tuple(r) for r in analysis.second_wave_audiences(spark, f"{data_dir}/{folder}", cap=20).collect()]
    assert len({r[:2] for r in found}) == len(found)
    waves = {1: defaultdict(set), 2: defaultdict(set)}
    for campaign, customer, wave in found:
        waves[wave][campaign].add(customer)
    assert waves[1] == first
    for campaign, named in segments.items():
        eligible = set().union(*(by_segment[s] for s in named if s is not None)) - first[campaign]
        assert waves[2][campaign] <= eligible and len(waves[2][campaign]) == min(20, len(eligible))


def test_second_wave_is_a_fair_and_repeatable_draw(spark):
    names = [f"P{i:02}" for i in range(20)]
    customers = spark.createDataFrame([(n, "New") for n in names], "customer_id string, customer_segment string")
    campaigns = spark.createDataFrame([(f"C{i}", "New") for i in range(1500)], "campaign_id string, target_segment string")
    events = spark.createDataFrame([(f"C{i}", names[k]) for i in range(1500) for k in range(0, 20, 2)],
                                   "campaign_id string, customer_id string")
    found = second_wave_audiences(customers, campaigns, events, cap=3).where("wave = 2")
    drawn = Counter(r["customer_id"] for r in found.collect())
    # 1500 campaigns draw 3 of the same 10 customers: 450 times each, with a standard deviation of 18.
    assert set(drawn) == set(names[1::2]) and all(abs(n - 450) < 90 for n in drawn.values())
    again = second_wave_audiences(customers.repartition(5), campaigns, events.repartition(3), cap=3).where("wave = 2")
    assert sorted(again.collect()) == sorted(found.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_data_model(spark, data_dir, folder, out_dir):
    def clean(text):
        return text and text.strip().upper()

    customers, plan, events, sales = (rows(spark, data_dir, folder, t) for t in (
        "customers", "campaigns", "campaign_events", "campaign_transactions"))
    channels, people = defaultdict(set), defaultdict(lambda: (set(), set()))
    for row in plan:
        channels[clean(row[0])].add(CHANNELS.get((row[2] or "").strip().lower()))
    for customer, segment, loyal in customers:
        people[clean(customer)][0].add(SEGMENTS.get((segment or "").strip().lower()))
        people[clean(customer)][1].add(loyal)
    expected = defaultdict(lambda: [False] * 4 + [0, 0.0])
    for customer, campaign, _, *flags in events:
        if customer is not None:
            row = expected[clean(campaign), clean(customer)]
            row[:4] = [True, *(a or bool(b) for a, b in zip(row[1:4], flags))]
    for row in current(sales).values():
        total = expected[clean(row[2]), clean(row[1])]
        total[4] += 1
        total[5] += row[7] or 0

    def agreed(values):
        return next(iter(values)) if len(values) == 1 else None

    found = analysis.build_semantic_model(spark, f"{data_dir}/{folder}", tables_dir=out_dir).collect()
    assert len(found) == len(expected)
    for campaign, customer, *about in map(tuple, found):
        row = expected[campaign, customer]
        segment, loyal = map(agreed, people[customer])
        assert about[:-1] == [agreed(channels[campaign]), segment, loyal, *row[:5]]
        assert about[-1] == pytest.approx(row[5], abs=0.005)
    assert spark.table("dim_customer").count() == len({clean(r[0]) for r in customers})
    assert spark.table("fact_sales").count() == sum(r[4] > 0 for r in expected.values())
