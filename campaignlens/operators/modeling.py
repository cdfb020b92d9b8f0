"""Models over the funnel and sales tables: conversion propensity, multi-touch
attribution and a matched estimate of incremental revenue.

All three are aggregates and key joins, so they scale with the tables; the
fitted objects (rates per feature cell, shares per buyer) are themselves
DataFrames, never driver-side collections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.functions.dates import iso_date
from campaignlens.functions.names import SEGMENTS, canonical
from campaignlens.functions.ratios import safe_ratio
from campaignlens.operators.grouping import dealt_by
from campaignlens.operators.lookups import attach_attributes, consistent_attributes

# --- conversion propensity -------------------------------------------------------

PROPENSITY_FEATURES = ("channel", "customer_segment", "loyalty_member")
PRIOR_WEIGHT = 20.0   # pseudo-rows pulling a sparse cell toward its backoff rate


def holdout_flag(customer_id: str = "customer_id"):
    """Holdout rows: customer ids ending in the digit 0."""
    return F.coalesce(F.col(customer_id).endswith("0"), F.lit(False))


def conversion_features(events: DataFrame, campaigns: DataFrame, customers: DataFrame) -> DataFrame:
    """Funnel rows with channel, segment and loyalty (NULL when unknown or conflicting)."""
    out = attach_attributes(events, campaigns, "campaign_id", ["channel"])
    return attach_attributes(out, customers, "customer_id", ["customer_segment", "loyalty_member"])


def fit_conversion_rates(train: DataFrame, prior: float = PRIOR_WEIGHT) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Smoothed conversion rates per feature cell, with backoff tables.

    Each full (channel, segment, loyalty) cell is shrunk toward the rate of
    its (channel, segment) cell, which is shrunk toward the channel rate,
    which is shrunk toward the overall rate -- a hierarchical empirical-Bayes
    estimate computed entirely with grouped aggregates.
    """
    label = F.col("converted").cast("long")
    overall = train.agg(F.sum(label).alias("_c0"), F.count(F.lit(1)).alias("_n0"))
    by_channel = train.groupBy("channel").agg(F.sum(label).alias("_c1"), F.count(F.lit(1)).alias("_n1"))
    by_pair = train.groupBy("channel", "customer_segment").agg(
        F.sum(label).alias("_c2"), F.count(F.lit(1)).alias("_n2"))
    by_cell = train.groupBy(*PROPENSITY_FEATURES).agg(
        F.sum(label).alias("_c3"), F.count(F.lit(1)).alias("_n3"))
    by_channel = by_channel.withColumnRenamed("channel", "_b_channel")
    pairs = by_pair.join(by_channel, F.col("channel").eqNullSafe(F.col("_b_channel"))).drop("_b_channel")
    return overall, pairs, by_cell


def conversion_propensity(events: DataFrame, campaigns: DataFrame, customers: DataFrame,
                          prior: float = PRIOR_WEIGHT) -> DataFrame:
    """campaign_id, customer_id, score in [0, 1], holdout for every funnel row.

    Training uses labelled rows outside the holdout; every row is scored.
    """
    return scored_rows(events, campaigns, customers, prior).select(
        "campaign_id", "customer_id", "score", "holdout")


def scored_rows(events: DataFrame, campaigns: DataFrame, customers: DataFrame,
                prior: float = PRIOR_WEIGHT) -> DataFrame:
    """Every funnel row with its features, label, holdout flag and score."""
    rows = conversion_features(events, campaigns, customers).withColumn("holdout", holdout_flag())
    train = rows.where(~F.col("holdout") & F.col("converted").isNotNull())
    overall, pairs, cells = fit_conversion_rates(train, prior)
    pairs = pairs.select(F.col("channel").alias("_p_channel"), F.col("customer_segment").alias("_p_segment"),
                         "_c1", "_n1", "_c2", "_n2")
    cells = cells.select(F.col("channel").alias("_k_channel"), F.col("customer_segment").alias("_k_segment"),
                         F.col("loyalty_member").alias("_k_loyalty"), "_c3", "_n3")
    scored = (rows
              .join(pairs, F.col("channel").eqNullSafe(F.col("_p_channel"))
                    & F.col("customer_segment").eqNullSafe(F.col("_p_segment")), "left")
              .join(cells, F.col("channel").eqNullSafe(F.col("_k_channel"))
                    & F.col("customer_segment").eqNullSafe(F.col("_k_segment"))
                    & F.col("loyalty_member").eqNullSafe(F.col("_k_loyalty")), "left"))
    # The overall rate is a single number; fetch it once.
    c0n0 = overall.first()
    base = (c0n0["_c0"] or 0) / c0n0["_n0"] if c0n0 and c0n0["_n0"] else 0.0
    def shrink(c: str, n: str, toward):
        return (F.coalesce(F.col(c), F.lit(0)) + F.lit(prior) * toward) / (F.coalesce(F.col(n), F.lit(0)) + F.lit(prior))
    p1 = shrink("_c1", "_n1", F.lit(base))
    p2 = shrink("_c2", "_n2", p1)
    p3 = shrink("_c3", "_n3", p2)
    return scored.select(*rows.columns, F.least(F.greatest(p3, F.lit(0.0)), F.lit(1.0)).alias("score"))


# --- multi-touch attribution ----------------------------------------------------------

def multi_touch_attribution(events: DataFrame, transactions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Linear multi-touch attribution of net revenue per campaign.

    A buyer's net revenue is shared equally among the plan campaigns that
    reached the buyer (any funnel row).  A buyer no plan campaign reached
    keeps the revenue on the single attributed campaign.  Returns, per plan
    campaign id: single_touch_revenue (as attributed), multi_touch_revenue,
    reached_buyers (buyers the campaign reached) and revenue_shift.

    Revenue is first reduced to one row per buyer (and per buyer and
    attributed campaign for the fallback), so the sharing step works on the
    distinct (campaign, buyer) reach pairs, never on transactions times
    campaigns.
    """
    plan_ids = campaigns.select("campaign_id").where(F.col("campaign_id").isNotNull()).distinct()
    # Dealt by buyer alone, so that counting a buyer's campaigns and sharing the revenue need no further exchange.
    reach = (dealt_by(events.select("campaign_id", "customer_id"), "customer_id").where(F.col("customer_id").isNotNull())
             .distinct().join(plan_ids, "campaign_id", "left_semi"))
    touches = reach.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_touches"))
    units = F.round(F.col("net_amount") * 100).cast("long")
    spend = (transactions.where(F.col("customer_id").isNotNull())
             .groupBy("customer_id").agg(F.coalesce(F.sum(units), F.lit(0)).alias("_units")))
    shared = (reach.join(touches, "customer_id").join(spend, "customer_id")
              .groupBy("campaign_id").agg(
                  F.sum(F.col("_units") / F.col("_touches")).alias("_mt_units"),
                  F.count(F.lit(1)).alias("reached_buyers")))
    untouched = (transactions.where(F.col("customer_id").isNotNull())
                 .join(touches, "customer_id", "left_anti")
                 .groupBy("campaign_id").agg(F.coalesce(F.sum(units), F.lit(0)).alias("_fallback")))
    single = transactions.groupBy("campaign_id").agg(F.coalesce(F.sum(units), F.lit(0)).alias("_st_units"))
    out = (plan_ids.join(single, "campaign_id", "left")
                   .join(shared, "campaign_id", "left")
                   .join(untouched, "campaign_id", "left"))
    st = F.coalesce("_st_units", F.lit(0)) / 100.0
    mt = (F.coalesce("_mt_units", F.lit(0.0)) + F.coalesce("_fallback", F.lit(0))) / 100.0
    return out.select("campaign_id", st.alias("single_touch_revenue"), mt.alias("multi_touch_revenue"),
                      F.coalesce("reached_buyers", F.lit(0)).alias("reached_buyers"),
                      (mt - st).alias("revenue_shift"))


# --- incremental (causal) revenue --------------------------------------------------

IMPACT_WINDOW_DAYS = 7


def causal_campaign_impact(events: DataFrame, transactions: DataFrame, customers: DataFrame,
                           campaigns: DataFrame, window_days: int = IMPACT_WINDOW_DAYS) -> DataFrame:
    """Incremental revenue per campaign against segment-matched non-recipients.

    For each campaign, spend is measured over its run plus the attribution
    window (start to end + ``window_days``) on every campaign.  The mean spend
    of recipients in the campaign's target segment is compared with the mean
    spend of that segment's other customers; the difference times the number
    of these recipients is the revenue the campaign caused beyond what they
    would have spent anyway.  Recipients of other segments have no control
    group and are left out.  Segments are compared by canonical name; of plan
    rows that disagree, the alphabetically first segment counts.

    Segment-day spend totals and per-recipient spend are aggregated first,
    so the date-range step joins campaign windows with a (segment, day)
    table and with the campaign's own recipients only.
    """
    named = customers.withColumn("customer_segment", canonical("customer_segment", SEGMENTS))
    seg = consistent_attributes(named, "customer_id", ["customer_segment"]).where(F.col("customer_segment").isNotNull())
    seg_sizes = seg.groupBy("customer_segment").agg(F.count(F.lit(1)).alias("_seg_size"))
    plan = (campaigns.where(F.col("campaign_id").isNotNull())
            .groupBy("campaign_id").agg(
                F.min(iso_date("start_date")).alias("_start"),
                F.max(F.date_add(iso_date("end_date"), window_days)).alias("_stop"),
                F.min(canonical("target_segment", SEGMENTS)).alias("customer_segment"))
            .where(F.col("_start").isNotNull() & F.col("_stop").isNotNull()))
    units = F.round(F.col("net_amount") * 100).cast("long")
    daily = (transactions.withColumn("_day", iso_date("transaction_date"))
             .where(F.col("_day").isNotNull() & F.col("customer_id").isNotNull())
             .groupBy("customer_id", "_day").agg(F.coalesce(F.sum(units), F.lit(0)).alias("_units")))
    seg_daily = daily.join(seg, "customer_id").groupBy("customer_segment", "_day") \
                     .agg(F.sum("_units").alias("_seg_units"))
    seg_window = (plan.join(seg_daily, "customer_segment")
                  .where(F.col("_day").between(F.col("_start"), F.col("_stop")))
                  .groupBy("campaign_id").agg(F.sum("_seg_units").alias("_seg_units")))
    recipients = (events.where(F.col("customer_id").isNotNull())
                  .select("campaign_id", "customer_id").distinct()
                  .join(plan.select("campaign_id", "customer_segment"), "campaign_id"))
    in_segment = recipients.join(seg, ["customer_id", "customer_segment"], "left_semi")
    rec_counts = in_segment.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("recipients"))
    rec_seg_spend = (in_segment.join(daily, "customer_id")
                     .join(plan.select("campaign_id", "_start", "_stop"), "campaign_id")
                     .where(F.col("_day").between(F.col("_start"), F.col("_stop")))
                     .groupBy("campaign_id").agg(F.sum("_units").alias("_rec_seg_units")))
    out = (plan.join(seg_sizes, "customer_segment", "left")
               .join(rec_counts, "campaign_id", "left").join(rec_seg_spend, "campaign_id", "left")
               .join(seg_window, "campaign_id", "left"))
    recipients_n = F.coalesce("recipients", F.lit(0))
    rec_mean = safe_ratio(F.coalesce("_rec_seg_units", F.lit(0)) / 100.0, recipients_n)
    control_n = F.coalesce("_seg_size", F.lit(0)) - recipients_n
    control_units = F.coalesce("_seg_units", F.lit(0)) - F.coalesce("_rec_seg_units", F.lit(0))
    control_mean = safe_ratio(control_units / 100.0, control_n)
    lift = rec_mean - control_mean
    return out.select(
        "campaign_id", "customer_segment", recipients_n.alias("recipients"),
        control_n.alias("control_customers"),
        rec_mean.alias("recipient_mean_spend"), control_mean.alias("control_mean_spend"),
        lift.alias("lift_per_recipient"), (lift * recipients_n).alias("incremental_revenue"))
