"""Dashboard queries over the unrounded campaign report.

All inputs here are campaign-grain (one row per plan row), so the windows
and single-row aggregates below run over small tables.  The only fact-table
work is the recount of distinct buyers, which is a shuffled distinct
aggregate, never a collected set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.functions.money import money_sum
from campaignlens.functions.ratios import safe_ratio

KPI_SUMS = ["customers_sent", "customers_opened", "customers_clicked",
            "customers_converted", "transactions"]
KPI_COLUMNS = ["campaigns", "budget", "net_revenue", "customers_sent", "customers_opened",
               "customers_clicked", "customers_converted", "transactions", "purchasing_customers",
               "open_rate", "click_rate", "conversion_rate", "click_to_conversion_rate", "roas",
               "average_order_value", "cost_per_conversion"]


def _sum0(c: str):
    return F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)


def kpi_cards(perf: DataFrame, transactions: DataFrame, by: str | None = None) -> DataFrame:
    """KPI cards over report rows, overall or per value of ``by``.

    Counts, budget and revenue are summed over the rows (a repeated plan row
    counts each time); buyers are recounted as distinct customers among the
    transactions of the group's campaign ids, because buyer counts do not add
    up across campaigns.  Ratios are recomputed from the sums.  ``by`` groups
    compare exactly and NULL is its own group.
    """
    keys = [by] if by else []
    sums = [F.count(F.lit(1)).alias("campaigns"), _sum0("budget"),
            F.coalesce(money_sum("net_revenue"), F.lit(0.0)).alias("net_revenue"),
            *[_sum0(c) for c in KPI_SUMS]]
    group_ids = perf.select(*keys, "campaign_id").where(F.col("campaign_id").isNotNull()).distinct()
    buyers_src = transactions.select("campaign_id", "customer_id").join(group_ids, "campaign_id")
    if by:
        totals = perf.groupBy(by).agg(*sums)
        buyers = buyers_src.groupBy(by).agg(F.count_distinct("customer_id").alias("purchasing_customers"))
        cards = totals.join(buyers, totals[by].eqNullSafe(buyers[by]), "left") \
                      .select(totals[by], *[totals[c] for c in totals.columns if c != by],
                              F.coalesce(buyers["purchasing_customers"], F.lit(0)).alias("purchasing_customers"))
    else:
        # Two single-row global aggregates joined on a constant key.
        totals = perf.agg(*sums).withColumn("_one", F.lit(1))
        buyers = buyers_src.agg(F.count_distinct("customer_id").alias("purchasing_customers")) \
                           .withColumn("_one", F.lit(1))
        cards = totals.join(buyers, "_one").drop("_one")
    return cards.select(
        *keys, *KPI_COLUMNS[:9],
        safe_ratio("customers_opened", "customers_sent").alias("open_rate"),
        safe_ratio("customers_clicked", "customers_opened").alias("click_rate"),
        safe_ratio("customers_converted", "customers_sent").alias("conversion_rate"),
        safe_ratio("customers_converted", "customers_clicked").alias("click_to_conversion_rate"),
        safe_ratio("net_revenue", "budget").alias("roas"),
        safe_ratio("net_revenue", "transactions").alias("average_order_value"),
        safe_ratio("budget", "customers_converted").alias("cost_per_conversion"),
    )


def slice_rows(perf: DataFrame, channels: Sequence[str] | None = None,
               segments: Sequence[str] | None = None) -> DataFrame:
    """Report rows matching the dashboard filters.

    OR within a filter, AND across filters; exact comparison, NULL never
    matches; a filter left as None keeps everything.
    """
    out = perf
    if channels is not None:
        out = out.where(F.col("channel").isin(list(channels)))
    if segments is not None:
        out = out.where(F.col("target_segment").isin(list(segments)))
    return out


def revenue_ranking(perf: DataFrame) -> DataFrame:
    """position (ties by id), competition rank, id, name and revenue."""
    by_revenue = Window.orderBy(F.desc("net_revenue"))
    by_position = Window.orderBy(F.desc("net_revenue"), F.asc("campaign_id"))
    return perf.select(
        F.row_number().over(by_position).cast("int").alias("position"),
        F.rank().over(by_revenue).cast("int").alias("rank"),
        "campaign_id", "campaign_name", "net_revenue")


def sliced_campaigns(perf: DataFrame) -> DataFrame:
    """The dashboard's campaign table: rank by revenue, results against both targets, and funnel counts."""
    return perf.select(
        F.rank().over(Window.orderBy(F.desc("net_revenue"))).cast("int").alias("rank"),
        "campaign_id", "campaign_name", "channel", "target_segment", "net_revenue", "roas", "roas_target",
        F.expr("roas - roas_target").alias("roas_variance"), F.expr("roas >= roas_target").alias("roas_met"),
        "conversion_rate", "conversion_target",
        F.expr("conversion_rate - conversion_target").alias("conversion_variance"),
        F.expr("conversion_rate >= conversion_target").alias("conversion_met"),
        "customers_sent", "customers_opened", "customers_clicked", "customers_converted")


def top_by_metric(perf: DataFrame, metric: str, k: int, columns: Sequence[str]) -> DataFrame:
    """Rows whose competition rank by ``metric`` (descending) is at most k.

    NULL metrics are excluded; ties at the cut are kept, so more than k rows
    can come back.  The rank filter on a literal lets Spark cut each
    partition to its top rows before the final window.
    """
    ranked = perf.where(F.col(metric).isNotNull()) \
                 .withColumn("rank", F.rank().over(Window.orderBy(F.desc(metric))).cast("int"))
    return ranked.where(F.col("rank") <= k).select(*columns)


def roas_vs_target(perf: DataFrame) -> DataFrame:
    """roas_gap and roas_met (on target counts as met); NULL operands give NULL."""
    return perf.select(
        "campaign_id", "roas", "roas_target",
        (F.col("roas") - F.col("roas_target")).alias("roas_gap"),
        (F.col("roas") >= F.col("roas_target")).alias("roas_met"))


def target_performance(perf: DataFrame) -> DataFrame:
    """Variance to both targets, a met flag for each and three-valued both_met."""
    conv_met = F.col("conversion_rate") >= F.col("conversion_target")
    roas_met = F.col("roas") >= F.col("roas_target")
    return perf.select(
        "campaign_id", "conversion_rate", "conversion_target",
        (F.col("conversion_rate") - F.col("conversion_target")).alias("conversion_variance"),
        conv_met.alias("conversion_met"),
        "roas", "roas_target",
        (F.col("roas") - F.col("roas_target")).alias("roas_variance"),
        roas_met.alias("roas_met"),
        (conv_met & roas_met).alias("both_met"))


FUNNEL_STAGES = (("sent", "customers_sent"), ("opened", "customers_opened"),
                 ("clicked", "customers_clicked"), ("converted", "customers_converted"))


def funnel_progression(perf: DataFrame) -> DataFrame:
    """Four rows, sent to converted: count, share of sent, step rate, drop-off."""
    totals = perf.agg(*[_sum0(c) for _, c in FUNNEL_STAGES])
    rows = []
    previous = None
    for order, (stage, c) in enumerate(FUNNEL_STAGES, start=1):
        rows.append(F.struct(
            F.lit(stage).alias("stage"), F.lit(order).alias("stage_order"),
            F.col(c).alias("customers"),
            safe_ratio(c, "customers_sent").alias("share_of_sent"),
            (safe_ratio(c, previous) if previous else F.lit(None).cast("double")).alias("step_rate"),
            ((F.col(previous) - F.col(c)) if previous else F.lit(None).cast("long")).alias("drop_off")))
        previous = c
    return totals.select(F.inline(F.array(*rows)))


def channel_rate_variance(perf: DataFrame, rates: DataFrame) -> DataFrame:
    """Observed rates per channel against the rate card; unknown channels flagged."""
    sums = perf.groupBy("channel").agg(
        *[_sum0(c).alias(stage) for stage, c in FUNNEL_STAGES])
    card = rates.select(F.col("channel").alias("card_channel"), "expected_open_rate",
                        "expected_click_rate", "expected_conversion_rate")
    joined = sums.join(card, sums["channel"] == card["card_channel"], "left")
    actual = {"open_rate": safe_ratio("opened", "sent"),
              "click_rate": safe_ratio("clicked", "opened"),
              "conversion_rate": safe_ratio("converted", "clicked")}
    return joined.select(
        "channel", F.col("card_channel").isNotNull().alias("known"),
        "sent", "opened", "clicked", "converted",
        *[v.alias(k) for k, v in actual.items()],
        "expected_open_rate", "expected_click_rate", "expected_conversion_rate",
        (actual["open_rate"] - F.col("expected_open_rate")).alias("open_variance"),
        (actual["click_rate"] - F.col("expected_click_rate")).alias("click_variance"),
        (actual["conversion_rate"] - F.col("expected_conversion_rate")).alias("conversion_variance"))
