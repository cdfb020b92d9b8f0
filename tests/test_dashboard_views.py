"""Dashboard views and lookups on hand-worked rows.  All ids and amounts are made up for the test."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from campaignlens.operators import reports as R
from campaignlens.plans import analysis, reporting
from test_sales_history import rows

PERF = ("campaign_id string, campaign_name string, channel string, target_segment string, budget long, net_revenue double, "
        "roas double, roas_target double, conversion_rate double, conversion_target double, transactions long, "
        "customers_sent long, customers_opened long, customers_clicked long, customers_converted long")


def report(spark):
    return spark.createDataFrame([
        ("C1", "a", "Email", "Active", 100, 250.0, 2.5, 2.0, 0.10, 0.10, 2, 100, 50, 20, 10),
        ("C2", "b", "SMS", "High Value", 100, 250.0, 2.5, 3.0, 0.05, None, 1, 100, 30, 0, 5),
        ("C3", "c", "email", "Active", 50, 900.0, 18.0, 1.0, 0.5, 0.1, 1, 10, 10, 10, 5),
        ("C4", "d", "SMS", "Active", 0, 20.0, None, 1.0, None, 0.1, 1, 0, 0, 0, 0),
        ("C5", "e", None, "Active", 10, 5.0, 0.5, 0.5, None, 0.1, 1, 0, 0, 0, 0)], PERF)


def test_roas_against_its_target(spark):
    assert R.roas_vs_target(report(spark)).orderBy("campaign_id").collect() == [
        ("C1", 2.5, 2.0, 0.5, True), ("C2", 2.5, 3.0, -0.5, False), ("C3", 18.0, 1.0, 17.0, True),
        ("C4", None, 1.0, None, None), ("C5", 0.5, 0.5, 0.0, True)]


def test_funnel_steps(spark):
    found = R.funnel_progression(report(spark).where("campaign_id in ('C1', 'C2')")).orderBy("stage_order").collect()
    assert found == [("sent", 1, 200, 1.0, None, None), ("opened", 2, 80, 0.4, 0.4, 120),
                     ("clicked", 3, 20, 0.1, 0.25, 60), ("converted", 4, 15, 0.075, 0.75, 5)]


def test_slices_compare_exactly_and_share_ranks(spark):
    kept = R.slice_rows(report(spark), channels=("Email", "SMS"), segments=("Active", "High Value"))
    found = R.sliced_campaigns(kept).orderBy("rank", "campaign_id").collect()
    assert [(r["rank"], r["campaign_id"], r["roas_variance"], r["roas_met"], r["conversion_variance"], r["conversion_met"])
            for r in found] == [(1, "C1", 0.5, True, 0.0, True), (1, "C2", -0.5, False, None, None),
                                (3, "C4", None, None, None, None)]


def test_rates_against_the_card(spark):
    card = spark.createDataFrame([("Email", 0.4, 0.5, 0.25)], "channel string, expected_open_rate double, "
                                 "expected_click_rate double, expected_conversion_rate double")
    found = {r["channel"]: r for r in R.channel_rate_variance(report(spark), card).collect()}
    email, sms = found["Email"], found["SMS"]
    assert (email["known"], email["open_rate"], email["click_rate"], email["conversion_rate"]) == (True, 0.5, 0.4, 0.5)
    assert (email["open_variance"], email["click_variance"], email["conversion_variance"]) == pytest.approx((0.1, -0.1, 0.25))
    assert not sms["known"] and sms["conversion_rate"] is None and sms["open_variance"] is None


def test_sliced_page_has_its_side_outputs(spark, data_dir, out_dir):
    folder = f"{data_dir}/sf0.01"
    table = reporting.sliced_dashboard(spark, folder, output_dir=out_dir)
    cards = spark.read.parquet(f"{out_dir}/kpi_cards").collect()
    assert cards == reporting.slice_report(spark, folder).collect() and cards[0]["campaigns"] == table.count() > 0
    sent = spark.read.parquet(f"{out_dir}/funnel").where("stage = 'sent'").first()["customers"]
    assert sent == table.agg(F.sum("customers_sent")).first()[0]


def test_kpi_cards_by_segment_add_up(spark, data_dir):
    folder = f"{data_dir}/odd"
    by_segment = reporting.kpi_by_segment(spark, folder).toPandas()
    whole = reporting.kpi_summary(spark, folder).first()
    for name in ("campaigns", "budget", "customers_sent", "transactions"):
        assert by_segment[name].sum() == whole[name]
    assert by_segment["net_revenue"].sum() == pytest.approx(whole["net_revenue"])


@pytest.mark.parametrize("folder", ["odd"])
def test_overlap_by_segment(spark, data_dir, folder):
    segments, audience = defaultdict(set), defaultdict(set)
    for customer, segment, _ in rows(spark, data_dir, folder, "customers"):
        segments[customer].add(segment)
    for customer, campaign, *_ in rows(spark, data_dir, folder, "campaign_events"):
        if customer is not None:
            own = segments[customer]
            audience[campaign, next(iter(own)) if len(own) == 1 else None].add(customer)
    expected = {(a, b, s): (len(x & y), len(x), len(y), len(x & y) / len(x | y))
                for (a, s), x in audience.items() for (b, t), y in audience.items() if a < b and s == t and x & y}
    found = {tuple(r)[:3]: tuple(r)[3:] for r in analysis.audience_overlap_by_segment(spark, f"{data_dir}/{folder}").collect()}
    assert found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(v) for k, v in expected.items())
