"""Streams of several batches with restarts end at the result of one pass over all rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from campaignlens.operators.performance import campaign_performance
from campaignlens.operators.quality import input_violations
from campaignlens.operators.revisions import merge_plan_revisions
from campaignlens.operators.sales import current_sales
from campaignlens.sources.tables import read_tables
from campaignlens.streaming import exports, jobs, key_checks

STREAMED = ("campaign_events", "campaign_transactions", "plan_revisions")


def arrive(tables, folder, part, parts=3):
    """Put a part of every table into its folder; rows are dealt by hash, so corrections often come first."""
    for name in STREAMED:
        rows = tables[name]
        rows = rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(parts)) == part)
        rows.coalesce(1).write.mode("append").parquet(f"{folder}/{name}")


@pytest.mark.parametrize("folder", ["odd"])
def test_streamed_report_equals_the_batch_report(spark, data_dir, out_dir, folder):
    t = read_tables(spark, f"{data_dir}/{folder}", "customers", "campaigns", *STREAMED)

    def streams():
        return {n: jobs.read_stream(spark, f"{out_dir}/in/{n}", n, max_files_per_trigger=1) for n in STREAMED}

    for part in (2, 0, 1):
        arrive(t, f"{out_dir}/in", part)
        if part != 0:  # two parts arrive between the runs
            report = jobs.campaign_report(*streams().values(), t["campaigns"], f"{out_dir}/report")
            s = streams()
            found = jobs.key_violations(s["campaign_transactions"], s["campaign_events"], t["customers"], t["campaigns"],
                                        f"{out_dir}/keys")
    expected = campaign_performance(merge_plan_revisions(t["campaigns"], t["plan_revisions"])[0], t["campaign_events"],
                                    current_sales(t["campaign_transactions"]))
    assert report.columns == expected.columns and report.count() == expected.count() > 0
    assert report.exceptAll(expected).count() == 0
    checks = input_violations(t["customers"], t["campaigns"], t["campaign_events"], t["campaign_transactions"]).where(
        "check not in ('customers_id_unique', 'campaigns_id_unique')")
    assert found.count() == checks.count() > 0 and found.exceptAll(checks).count() == 0


def test_a_correction_moves_the_buyer(spark, out_dir):
    def batch(n, *rows):
        sales = spark.createDataFrame([(i, who, where, None, None, None, "Completed", net, None) for i, who, where, net, _ in rows],
                                      "transaction_id string, customer_id string, campaign_id string, transaction_date string, "
                                      "gross_amount double, discount_amount double, status string, net_amount double, "
                                      "exported_at timestamp_ntz")
        at = F.create_map(*[F.lit(x) for i, *_, day in rows for x in (i, f"2026-01-{day:02}")])
        sales = sales.withColumn("exported_at", at[F.col("transaction_id")].cast("timestamp_ntz"))
        changes = exports.sales_changes(exports.merge_exports(sales, out_dir, n))
        both = exports.campaign_changes(changes).join(exports.buyer_changes(changes, out_dir, n), "campaign_id", "left")
        exports.write_batch(both.fillna(0), f"{out_dir}/changes", n)
        return {r["campaign_id"]: (r["transactions"], r["purchasing_customers"], r["cents"])
                for r in exports.campaign_totals(spark, out_dir).collect()}

    assert batch(0, ("T1", "A", "X", 5.0, 1), ("T2", "A", "X", 7.0, 1)) == {"X": (2, 1, 1200)}
    assert batch(1, ("T1", "A", "Y", 4.0, 2)) == {"X": (1, 1, 700), "Y": (1, 1, 400)}
    assert batch(1, ("T1", "A", "Y", 4.0, 2)) == {"X": (1, 1, 700), "Y": (1, 1, 400)}  # the same batch again
    assert batch(2, ("T2", "B", "Y", 7.0, 3)) == {"X": (0, 0, 0), "Y": (2, 2, 1100)}
    assert batch(3, ("T2", "A", "X", 9.0, 2)) == {"X": (0, 0, 0), "Y": (2, 2, 1100)}  # older than the version held


def test_filter_misses_no_value(spark):
    def values(low, high):
        return spark.range(low, high).select(F.lit("c").alias("check"), F.col("id").cast("string").alias("key"),
                                             F.when(F.col("id") % 2 == 0, "x").alias("key2"))
    bits = values(0, 5000).select(F.explode(F.array(*key_checks._filter_slots())).alias("slot")).groupBy(
        F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    found = {int(r["key"]) for r in key_checks.seen_before(values(3000, 9000), bits).collect()}
    assert set(range(3000, 5000)) <= found and len(found) < 2010
