"""Incremental revenue and conflict quarantine on small made-up tables."""

from __future__ import annotations

import datetime

from campaignlens.operators.modeling import causal_campaign_impact
from campaignlens.plans.cleaning import upsert_transactions
from campaignlens.schemas import CAMPAIGN_TRANSACTIONS


def test_impact_compares_recipients_with_their_own_segment(spark):
    customers = spark.createDataFrame(
        [("a", "Active"), ("b", " ACTIVE "), ("c", "active"), ("d", "Active"), ("e", "New")],
        "customer_id string, customer_segment string")
    campaigns = spark.createDataFrame([("p", "2026-01-01", "2026-01-10", "ACTIVE")],
                                      "campaign_id string, start_date string, end_date string, target_segment string")
    events = spark.createDataFrame([("p", "a"), ("p", "b"), ("p", "e")], "campaign_id string, customer_id string")
    transactions = spark.createDataFrame(
        [("a", "2026-01-02", 30.0), ("b", "2026-01-17", 10.0), ("c", "2026-01-05", 8.0), ("e", "2026-01-05", 900.0),
         ("d", "2026-01-18", 500.0)], "customer_id string, transaction_date string, net_amount double")
    row = causal_campaign_impact(events, transactions, customers, campaigns).first()
    assert (row["recipients"], row["control_customers"]) == (2, 2)
    assert (row["recipient_mean_spend"], row["control_mean_spend"], row["incremental_revenue"]) == (20.0, 4.0, 32.0)


def test_conflicting_latest_exports_are_quarantined(spark, tmp_path):
    names = CAMPAIGN_TRANSACTIONS.fieldNames()
    first, second = datetime.datetime(2026, 3, 1), datetime.datetime(2026, 3, 2)

    def row(key, at, status):
        given = {"transaction_id": key, "exported_at": at, "status": status}
        return tuple(given.get(name) for name in names)

    rows = [row("t1", first, "completed"), row("t1", second, "refunded"),
            row("t2", second, "completed"), row("t2", second, "refunded")]
    spark.createDataFrame(rows, CAMPAIGN_TRANSACTIONS).write.parquet(f"{tmp_path}/in/campaign_transactions.parquet")
    kept = upsert_transactions(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()
    assert [(r["transaction_id"], r["status"]) for r in kept] == [("t1", "refunded")]
    assert [r[0] for r in spark.read.parquet(f"{tmp_path}/out/quarantine").collect()] == ["t2"]
