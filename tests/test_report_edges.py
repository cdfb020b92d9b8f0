"""Campaign report semantics on small hand-made tables: the six-campaign case,
empty campaigns, zero budgets, refunds, NULLs, rounding and the validation gate.
The six campaigns are the report's golden case with known results; the other
ids and amounts are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from campaignlens.functions.money import round_half_even
from campaignlens.operators import performance as P
from campaignlens.operators import quality as Q
from campaignlens.operators import reports as R
from campaignlens.schemas import CAMPAIGN_EVENTS, CAMPAIGN_TRANSACTIONS, CAMPAIGNS, CUSTOMERS

# (id, channel, budget, conversion target, roas target, opened, clicked, converted, revenue)
SIX = [("CMP-001", "Email", 400, 0.08, 4.0, 81, 28, 13, 1458.00),
       ("CMP-006", "Paid Search", 900, 0.05, 3.0, 91, 31, 7, 1231.75),
       ("CMP-003", "SMS", 500, 0.07, 2.0, 98, 32, 13, 1098.66),
       ("CMP-004", "Push", 300, 0.09, 4.5, 85, 28, 9, 1057.66),
       ("CMP-005", "Email", 350, 0.10, 5.0, 66, 30, 10, 872.59),
       ("CMP-002", "Paid Social", 1200, 0.04, 2.5, 93, 21, 3, 102.50)]


def six_campaigns(spark):
    plan, events, sales = [], [], []
    for cid, channel, budget, ct, rt, opened, clicked, converted, revenue in SIX:
        plan.append((cid, f"name {cid}", channel, "2026-03-01", "2026-03-21", budget, "Active", ct, rt))
        for i in range(120):
            events.append((f"CUS-{cid}-{i:03d}", cid, True, i < opened, i < clicked, i < converted))
        cents = round(revenue * 100)
        for i in range(converted):
            amount = (cents - (cents // converted) * (converted - 1)) if i == 0 else cents // converted
            sales.append((f"TRX-{cid}-{i}", f"CUS-{cid}-{i:03d}", cid, "2026-03-22", amount / 100, 0.0,
                          "Completed", amount / 100, None))
    return (spark.createDataFrame(plan, CAMPAIGNS), spark.createDataFrame(events, CAMPAIGN_EVENTS),
            spark.createDataFrame(sales, CAMPAIGN_TRANSACTIONS))


def test_six_campaign_case(spark):
    plan, events, sales = six_campaigns(spark)
    rows = {r.campaign_id: r for r in P.curated_rows(P.campaign_performance(plan, events, sales)).collect()}
    assert [r.campaign_id for r in sorted(rows.values(), key=lambda r: r.position)] == \
        ["CMP-001", "CMP-006", "CMP-003", "CMP-004", "CMP-005", "CMP-002"]
    r = rows["CMP-003"]
    assert r.click_to_conversion_rate == 0.4062          # 13/32 rounds half to even
    assert (r.average_order_value, r.roas, r.cost_per_conversion) == (84.51, 2.1973, 38.46)
    assert rows["CMP-001"].open_rate == 0.675 and rows["CMP-002"].cost_per_conversion == 400.0
    kpi = R.kpi_cards(P.campaign_performance(plan, events, sales), sales).first()
    assert (kpi.budget, round(kpi.net_revenue, 2), kpi.customers_sent, kpi.customers_converted) == \
        (3650, 5821.16, 720, 55)
    assert round(kpi.roas, 4) == 1.5948 and round(kpi.conversion_rate, 4) == 0.0764
    met = R.target_performance(P.campaign_performance(plan, events, sales)).where("both_met").collect()
    assert [m.campaign_id for m in met] == ["CMP-003"]


def test_no_activity_zero_budget_refund_and_nulls(spark):
    plan = spark.createDataFrame([
        ("A", "a", "Email", "2026-01-01", "2026-02-30", 100, "New", 0.1, 2.0),   # impossible end date
        ("B", "b", "SMS", " 2026-1-5 ", "TBD", 0, "New", 0.1, 2.0),              # zero budget
        ("C", "c", "SMS", None, "", None, "New", None, None),                   # nothing at all
        ("D", "d", "Push", "2026-01-01", "2026-01-08", 50, "New", 0.1, 1.0)], CAMPAIGNS)
    events = spark.createDataFrame([
        ("u1", "B", True, False, False, False), ("u2", "B", False, None, True, True),
        ("u3", "D", True, True, True, True), ("u4", "D", True, True, None, None),
        ("u5", "Z", True, True, True, True)], CAMPAIGN_EVENTS)
    sales = spark.createDataFrame([
        ("T1", "u3", "D", "2026-01-09", 50.0, 0.0, "Refunded", -50.0, None),
        ("T2", "u3", "B", "x", 10.0, 0.0, "Completed", 10.0, None),
        ("T3", "u3", "B", "x", None, 0.0, "Completed", None, None),
        ("T9", "u5", "Z", "x", 99.0, 0.0, "Completed", 99.0, None)], CAMPAIGN_TRANSACTIONS)
    rows = {r.campaign_id: r for r in P.campaign_performance(plan, events, sales).collect()}
    a, b, c, d = rows["A"], rows["B"], rows["C"], rows["D"]
    assert a.end_date is None and a.customers_sent == 0 and a.net_revenue == 0.0 and a.roas == 0.0
    assert a.open_rate is None and a.cost_per_conversion is None and a.average_order_value == 0.0
    assert str(b.start_date) == "2026-01-05" and b.end_date is None
    assert (b.customers_sent, b.customers_opened, b.customers_clicked, b.customers_converted) == (2, 0, 1, 1)
    assert b.open_rate == 0.0 and b.click_rate is None and b.roas is None and b.cost_per_conversion == 0.0
    assert (b.transactions, b.net_revenue, b.average_order_value) == (2, 10.0, 10.0)
    assert c.roas is None and c.customers_sent == 0
    assert (d.net_revenue, d.average_order_value, d.transactions, d.purchasing_customers) == (-50.0, -50.0, 1, 1)
    assert "Z" not in rows and len(rows) == 4


def test_rounding_half_even_on_the_double(spark):
    df = spark.createDataFrame([(0.40625,), (18.685,), (-0.001,), (None,)], "x double")
    out = [r[0] for r in df.select(round_half_even("x", 4), ).collect()]
    assert out[0] == 0.4062 and out[3] is None
    two = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert two[1] == 18.68 and str(two[2]) == "0.0"


def test_validation_gate_names_failed_checks(spark):
    customers = spark.createDataFrame([("c1", "New", True), ("c1", "New", True), (None, "New", False),
                                       (None, "Active", False)], CUSTOMERS)
    campaigns = spark.createDataFrame([("k1", "n", "Email", None, None, 1, "New", 0.1, 1.0)], CAMPAIGNS)
    events = spark.createDataFrame([("c1", "k1", True, True, True, True), ("c1", "k1", True, False, False, False),
                                    ("cX", "k1", True, True, True, True), (None, "k9", True, True, True, True)],
                                   CAMPAIGN_EVENTS)
    sales = spark.createDataFrame([("t1", "zz", "k1", None, 1.0, 0.0, "Completed", 1.0, None)], CAMPAIGN_TRANSACTIONS)
    v = Q.input_violations(customers, campaigns, events, sales)
    got = {(r.check, r.key, r.key2, r.rows) for r in v.collect()}
    assert ("customers_id_unique", "c1", None, 2) in got
    assert ("customers_id_unique", None, None, 2) in got             # NULL is one value
    assert ("events_grain_unique", "k1", "c1", 2) in got
    assert ("events_customer_known", "cX", None, 1) in got
    assert ("events_customer_known", None, None, 1) in got           # NULL never matches
    assert ("events_campaign_known", "k9", None, 1) in got
    with pytest.raises(Q.ValidationFailed) as err:
        Q.require_no_violations(v)
    assert "events_grain_unique" in str(err.value) and "transactions_id_unique" not in str(err.value)


def test_ranking_ties_and_top_k(spark):
    perf = spark.createDataFrame([("a", "A", 10.0, 1.0), ("b", "B", 10.0, 2.0), ("c", "C", -5.0, 2.0),
                                  ("d", "D", 7.0, None)], "campaign_id string, campaign_name string, "
                                 "net_revenue double, roas double")
    ranked = [(r.position, r.rank, r.campaign_id) for r in R.revenue_ranking(perf).orderBy("position").collect()]
    assert ranked == [(1, 1, "a"), (2, 1, "b"), (3, 3, "d"), (4, 4, "c")]
    top = R.top_by_metric(perf.withColumn("budget", F.lit(1)), "roas", 1, ["campaign_id", "rank"]).collect()
    assert sorted(r.campaign_id for r in top) == ["b", "c"]
