"""Behaviour of jobs without a fixed SQL answer: gates that raise, pricing,
numbering, audiences, approximations, models, upserts and stream restarts.
Checked against brute-force computations, exact round trips or stated laws.
Hand-written rows (ids such as C1, K1, O1 and their amounts) are made up for the tests.
"""

from __future__ import annotations

import glob
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from campaignlens.operators import approx as X
from campaignlens.operators import audiences, cleaning
from campaignlens.operators.quality import ValidationFailed
from campaignlens.plans import analysis, cleaning as cleaning_jobs, streams
from campaignlens.streaming import exports
from campaignlens.schemas import  CUSTOMERS
from campaignlens.sources.tables import SchemaMismatch, read_table


def pdf(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pandas()


def test_schema_mismatch_fails(spark, out_dir):
    spark.createDataFrame([("c1", 1)], "customer_id string, customer_segment int") \
         .write.parquet(f"{out_dir}/customers.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, out_dir, "customers")


def test_curated_report_on_cleaned_inputs(spark, data_dir, out_dir):
    report = cleaning_jobs.quarantine_and_report(spark, f"{data_dir}/odd", output_dir=out_dir)
    rows = report.orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    revenue = [r.net_revenue for r in rows]
    assert revenue == sorted(revenue, reverse=True)
    csv = glob.glob(f"{out_dir}/report/csv/*.csv")
    assert len(csv) == 1 and len(pd.read_csv(csv[0])) == len(rows)
    assert spark.read.parquet(f"{out_dir}/quarantine").count() > 0
    assert spark.table("campaign_performance").count() == len(rows)


def test_build_audiences_sizes_membership_and_repeatability(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    a1 = analysis.build_audiences(spark, folder).cache()
    cust, plan = pdf(folder, "customers"), pdf(folder, "campaigns")
    targets = plan.dropna(subset=["target_segment"]).groupby("campaign_id")["target_segment"].apply(set)
    got = a1.groupBy("campaign_id").agg(F.count("*").alias("n"), F.countDistinct("customer_id").alias("d")).toPandas()
    got = got.set_index("campaign_id")
    for cid, segs in targets.items():
        eligible = set(cust[cust.customer_segment.isin(segs)].customer_id)
        expect = min(120, len(eligible))
        n = int(got.loc[cid, "n"]) if cid in got.index else 0
        assert n == expect and (n == 0 or int(got.loc[cid, "d"]) == n)
    members = a1.toPandas()
    seg_of = cust.groupby("customer_id")["customer_segment"].apply(set)
    assert all(seg_of[r.customer_id] & targets[r.campaign_id] for r in members.itertuples())
    # Same seed and tables, other partitioning and row order: same audiences.
    shuffled_c = read_table(spark, folder, "customers").repartition(13).orderBy(F.rand(7))
    shuffled_p = read_table(spark, folder, "campaigns").repartition(3)
    a2 = audiences.build_audiences(shuffled_c, shuffled_p)
    assert a1.exceptAll(a2).count() == 0 and a2.exceptAll(a1).count() == 0


def test_approximations_within_their_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    tx = pdf(folder, "campaign_transactions")
    exact = tx.dropna(subset=["customer_id"]).groupby("campaign_id")["customer_id"].nunique()
    est = analysis.approx_distinct_purchasers(spark, folder).toPandas().set_index("campaign_id")
    for cid, n in exact.items():
        e = est.loc[cid, "buyers_estimate"]
        assert (e == n) if n < 100 else abs(e - n) <= 0.05 * n
    q = analysis.approx_order_value_quantiles(spark, folder).toPandas()
    for r in q.itertuples():
        values = sorted(tx[(tx.campaign_id == r.campaign_id) & tx.net_amount.notna()].net_amount)
        assert r.amounts == len(values)
        for p, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - p * len(values)) for k in ranks) <= max(1, 0.01 * len(values)) + 1
    share = tx.dropna(subset=["customer_id"]).customer_id.value_counts(normalize=True)
    heavy = analysis.approx_heavy_buyers(spark, folder).toPandas().set_index("customer_id")
    assert set(share[share >= 0.005].index) <= set(heavy.index)
    assert all(share[c] >= 0.0025 and abs(heavy.loc[c, "share_estimate"] - share[c]) <= 0.0005 for c in heavy.index)


def test_conversion_propensity_quality(spark, data_dir):
    from campaignlens.operators import modeling
    folder = f"{data_dir}/sf0.1"
    t = {n: read_table(spark, folder, n) for n in ("campaign_events", "campaigns", "customers")}
    scored = modeling.scored_rows(t["campaign_events"], t["campaigns"], t["customers"])
    assert analysis.conversion_propensity(spark, folder).count() == t["campaign_events"].count()
    hold = scored.where(F.col("holdout") & F.col("converted").isNotNull()) \
                 .select("score", F.col("converted").cast("int").alias("y")).toPandas()
    assert hold.score.between(0, 1).all() and hold.y.sum() >= 200
    ranks = hold.score.rank(method="average")
    pos, neg = int(hold.y.sum()), int((1 - hold.y).sum())
    auc = (ranks[hold.y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)
    assert auc >= 0.62, auc
    assert abs(hold.score.mean() - hold.y.mean()) <= 0.15 * hold.y.mean()
    again = analysis.conversion_propensity(spark, folder)
    first = analysis.conversion_propensity(spark, folder)
    assert first.exceptAll(again).count() == 0


def test_upsert_batches_in_any_order(spark, data_dir, out_dir):
    tx = read_table(spark, f"{data_dir}/odd", "campaign_transactions")
    exports.merge_exports(tx, f"{out_dir}/one", 0)
    days = [r[0] for r in tx.select(F.to_date("exported_at").alias("d")).distinct().orderBy(F.desc("d")).collect()]
    step = max(1, len(days) // 4)
    batches = [days[i:i + step] for i in range(0, len(days), step)]   # newest exports first
    for n, batch in enumerate([*batches, days[:1]]):                  # rows sent again change nothing
        exports.merge_exports(tx.where(F.to_date("exported_at").isin(batch)), f"{out_dir}/many", n)
    exports.merge_exports(tx.where(F.to_date("exported_at").isin(batches[1])), f"{out_dir}/many", 1)  # run again
    a, b = (cleaning.current_versions(exports.merged_exports(spark, f"{out_dir}/{name}"))[0] for name in ("one", "many"))
    assert a.count() == b.count() and a.exceptAll(b).count() == 0
    ids = a.groupBy("transaction_id").count().where("count > 1").count()
    assert ids == 0


def test_streams_survive_restarts(spark, data_dir, out_dir):
    import pyarrow as pa
    src, state = f"{out_dir}/src", f"{out_dir}/state"
    os.makedirs(src)
    tx = pdf(f"{data_dir}/odd", "campaign_transactions").sort_values("exported_at")
    parts = [tx.iloc[k * len(tx) // 3:(k + 1) * len(tx) // 3] for k in range(3)]

    def arrive(k):
        pq.write_table(pa.Table.from_pandas(parts[k], preserve_index=False), f"{src}/p{k}.parquet")

    def run():
        stream = streams.jobs.read_stream(spark, src, "campaign_transactions", max_files_per_trigger=1)
        return streams.jobs.revenue_incremental(stream, state)

    arrive(0)
    assert run().count() > 0
    arrive(1)
    arrive(2)
    final = run().toPandas().set_index("campaign_id")   # restarts from the checkpoint
    assert run().count() == len(final)                  # a run with no new input changes nothing
    exact = tx.groupby("campaign_id").agg(transactions=("transaction_id", "nunique"),
                                          purchasing_customers=("customer_id", "nunique"),
                                          net_revenue=("net_amount", "sum"))
    assert len(final) == len(exact)
    for cid, r in exact.iterrows():
        assert final.loc[cid, "transactions"] == r.transactions
        assert final.loc[cid, "purchasing_customers"] == r.purchasing_customers
        assert abs(final.loc[cid, "net_revenue"] - r.net_revenue) < 1e-6


def test_gated_stages_obey_the_law(spark, data_dir):
    g = cleaning_jobs.gate_funnel_stages(spark, f"{data_dir}/odd")
    bad = g.where((F.col("converted") & ~F.col("clicked")) | (F.col("clicked") & ~F.col("opened"))
                  | F.col("opened").isNull() | F.col("clicked").isNull() | F.col("converted").isNull())
    assert bad.count() == 0


def test_collapse_keeps_equal_repeats_and_sets_conflicts_aside(spark):
    df = spark.createDataFrame([("a", "New", True), ("a", "New", True), ("b", "New", True),
                                ("b", None, True), ("c", None, None)], CUSTOMERS)
    kept, conflicts = cleaning.collapse_by_key(df, ["customer_id"])
    assert sorted(r.customer_id for r in kept.collect()) == ["a", "c"]
    assert [r.customer_id for r in conflicts.collect()] == ["b"]


def test_heavy_buyers_on_a_skewed_table(spark):
    rows = [("hot", i) for i in range(3000)] + [(f"c{i % 900}", i) for i in range(6000)]
    df = spark.createDataFrame(rows, "customer_id string, n long").repartition(9)
    got = X.approx_heavy_buyers(df).collect()
    assert [r.customer_id for r in got] == ["hot"] and abs(got[0].share_estimate - 1 / 3) < 1e-9


def test_quarantine_stream_lands_each_row_once_across_restarts(spark, data_dir, out_dir):
    import pyarrow as pa
    folder = f"{data_dir}/odd"
    src, state = f"{out_dir}/src", f"{out_dir}/state"
    os.makedirs(src)
    tx = pdf(folder, "campaign_transactions").sort_values("exported_at")
    parts = [tx.iloc[k * len(tx) // 3:(k + 1) * len(tx) // 3] for k in range(3)]
    plan, cust = read_table(spark, folder, "campaigns"), read_table(spark, folder, "customers")

    def run():
        stream = streams.jobs.read_stream(spark, src, "campaign_transactions", max_files_per_trigger=1)
        return streams.jobs.transaction_quarantine(stream, plan, cust, state)

    pq.write_table(pa.Table.from_pandas(parts[0], preserve_index=False), f"{src}/p0.parquet")
    assert run().count() == len(parts[0])
    for k in (1, 2):
        pq.write_table(pa.Table.from_pandas(parts[k], preserve_index=False), f"{src}/p{k}.parquet")
    streamed = run()
    batch = cleaning.transaction_reasons(read_table(spark, folder, "campaign_transactions"), plan, cust)
    assert streamed.count() == len(tx)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
