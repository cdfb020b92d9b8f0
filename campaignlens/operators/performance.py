"""Campaign performance: the campaign-grain report and its building blocks.

Funnel rows and transactions are reduced to one row per campaign *before*
they meet the plan, so the two fact tables never multiply each other.  Both
reductions are single ``groupBy().agg()`` calls with partial aggregation on
the map side: whatever the skew of a campaign, at most one row per campaign
and input partition crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.functions.dates import iso_date
from campaignlens.functions.money import money_mean, money_sum, round_half_even
from campaignlens.functions.ratios import safe_ratio

PLAN_COLUMNS = ["campaign_id", "campaign_name", "channel", "target_segment",
                "start_date", "end_date", "budget", "conversion_target", "roas_target"]
FUNNEL_COUNTS = ["customers_sent", "customers_opened", "customers_clicked", "customers_converted"]
SALES_COUNTS = ["transactions", "purchasing_customers"]
SALES_MONEY = ["net_revenue", "average_order_value"]
RATIOS = ["open_rate", "click_rate", "conversion_rate", "click_to_conversion_rate",
          "roas", "cost_per_conversion"]
REPORT_COLUMNS = PLAN_COLUMNS + FUNNEL_COUNTS + SALES_COUNTS + SALES_MONEY + RATIOS

# Places used when the report is rounded for export.
MONEY_COLUMNS = ("net_revenue", "average_order_value", "cost_per_conversion")
RATE_COLUMNS = ("open_rate", "click_rate", "conversion_rate", "click_to_conversion_rate", "roas")


def campaign_funnel(events: DataFrame, key: str = "campaign_id") -> DataFrame:
    """Funnel counts per campaign.

    ``customers_sent`` counts every row (the ``sent`` flag is not read); the
    other stages count rows whose flag is true, so NULL is not counted.
    """
    return events.groupBy(key).agg(
        F.count(F.lit(1)).alias("customers_sent"),
        F.count_if(F.col("opened")).alias("customers_opened"),
        F.count_if(F.col("clicked")).alias("customers_clicked"),
        F.count_if(F.col("converted")).alias("customers_converted"),
    )


def campaign_revenue(transactions: DataFrame, key: str = "campaign_id") -> DataFrame:
    """Sales measures per campaign.

    Distinct transactions and buyers (refunds included), the signed net
    revenue over all rows (repeats included) and the mean of non-NULL
    amounts.  Money is summed exactly in cents.
    """
    return transactions.groupBy(key).agg(
        F.count_distinct("transaction_id").alias("transactions"),
        F.count_distinct("customer_id").alias("purchasing_customers"),
        money_sum("net_amount").alias("net_revenue"),
        money_mean("net_amount").alias("average_order_value"),
    )


def with_ratios(df: DataFrame) -> DataFrame:
    """Add the six campaign ratios; each is NULL for a zero or NULL divisor."""
    return df.withColumns({
        "open_rate": safe_ratio("customers_opened", "customers_sent"),
        "click_rate": safe_ratio("customers_clicked", "customers_opened"),
        "conversion_rate": safe_ratio("customers_converted", "customers_sent"),
        "click_to_conversion_rate": safe_ratio("customers_converted", "customers_clicked"),
        "roas": safe_ratio("net_revenue", "budget"),
        "cost_per_conversion": safe_ratio("budget", "customers_converted"),
    })


def typed_plan(campaigns: DataFrame) -> DataFrame:
    """The plan's report columns with start and end dates typed leniently."""
    return campaigns.select(
        "campaign_id", "campaign_name", "channel", "target_segment",
        iso_date("start_date").alias("start_date"),
        iso_date("end_date").alias("end_date"),
        "budget", "conversion_target", "roas_target")


def campaign_performance(campaigns: DataFrame, events: DataFrame,
                         transactions: DataFrame, plan_typed: bool = False) -> DataFrame:
    """One unrounded row per plan row: 9 plan columns, 8 measures, 6 ratios.

    Campaign ids match exactly.  A plan row without funnel rows or sales
    keeps zero counts, zero revenue and zero order value; its funnel ratios
    and cost per conversion are NULL, and its ROAS is 0 unless the budget is
    0 or NULL.  A repeated plan row gives a repeated output row.
    """
    plan = campaigns if plan_typed else typed_plan(campaigns)
    return report_rows(plan, campaign_funnel(events), campaign_revenue(transactions))


def report_rows(plan: DataFrame, funnel: DataFrame, revenue: DataFrame) -> DataFrame:
    """The report from the typed plan and the measures of each campaign."""
    joined = plan.join(funnel, "campaign_id", "left").join(revenue, "campaign_id", "left")
    filled = joined.fillna(0, subset=FUNNEL_COUNTS + SALES_COUNTS).fillna(0.0, subset=SALES_MONEY)
    return with_ratios(filled).select(*REPORT_COLUMNS)


def rank_by_revenue(perf: DataFrame) -> DataFrame:
    """Add ``position`` 1..N by unrounded revenue, highest first, ties by id.

    The report has one row per campaign, so the global ordering window runs
    over a campaign-grain table, never over a fact table.
    """
    order = Window.orderBy(F.desc("net_revenue"), F.asc("campaign_id"))
    return perf.withColumn("position", F.row_number().over(order).cast("int"))


def round_report(perf: DataFrame) -> DataFrame:
    """Round money to 2 places and ratios to 4, half to even on the double."""
    return perf.withColumns(
        {c: round_half_even(c, 2) for c in MONEY_COLUMNS}
        | {c: round_half_even(c, 4) for c in RATE_COLUMNS})


def curated_rows(perf: DataFrame) -> DataFrame:
    """Position plus the 23 report columns, sorted by position and rounded."""
    ranked = rank_by_revenue(perf)
    return round_report(ranked).select("position", *REPORT_COLUMNS).orderBy("position")
