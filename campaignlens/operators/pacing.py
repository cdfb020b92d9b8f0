"""Campaign pacing: what each campaign has earned so far, day by day, against the plan of that day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.functions.dates import iso_date
from campaignlens.functions.money import MONEY_PLACES, money_units
from campaignlens.functions.ratios import safe_ratio
from campaignlens.operators.revisions import merge_plan_revisions
from campaignlens.operators.sales import current_sales

#: Sales follow a campaign's end by up to a week.
DAYS_AFTER_END = 7
PLANNED = ("budget", "roas_target")


def campaign_pacing(campaigns: DataFrame, revisions: DataFrame, touches: DataFrame, transactions: DataFrame) -> DataFrame:
    """Running clicks, sales and revenue per campaign and day, with the budget and target then in force.

    Days run from the start to a week after the end of the final plan; what
    happened earlier is in the first day's totals.  Campaigns with differing plan
    rows or without usable dates are left out.  Repeated clicks count once, and
    sales count as last exported.

    Clicks, sales and revisions are first reduced to one row per campaign and
    day, so the running totals go over days, never over the rows behind them.
    """
    row = F.struct(*campaigns.columns)
    plan = (campaigns.groupBy("campaign_id").agg(F.min(row).alias("row"), F.max(row).alias("other"))
            .where(F.col("row").eqNullSafe(F.col("other"))).select("row.*"))
    final = merge_plan_revisions(plan, revisions)[0].select(
        "campaign_id", iso_date("start_date").alias("first"), iso_date("end_date").alias("last")).where("first <= last")
    calendar = final.join(plan.select("campaign_id", *PLANNED), "campaign_id").select(
        "campaign_id", F.explode(F.sequence("first", F.date_add("last", DAYS_AFTER_END))).alias("day"),
        *[F.col(c).alias(f"first_{c}") for c in PLANNED], F.lit(True).alias("shown"))

    clicks = touches.distinct().groupBy("campaign_id", F.to_date("touched_at").alias("day")).agg(F.count("*").alias("clicks"))
    sales = (current_sales(transactions).withColumn("day", iso_date("transaction_date")).where("day is not null")
             .groupBy("campaign_id", "day").agg(F.count("*").alias("transactions"), F.sum(money_units("net_amount")).alias("cents")))
    # The last value set wins, as when revisions are merged into the plan.
    changes = revisions.groupBy("campaign_id", F.to_date("revised_at").alias("day")).agg(
        *[F.max(F.when(F.col(c).isNotNull(), F.struct("revised_at", "source_file", c))).alias(c) for c in PLANNED])

    days = calendar
    for part in (clicks, sales, changes):
        days = days.unionByName(part, allowMissingColumns=True)
    days = days.groupBy("campaign_id", "day").agg(
        *[F.max(c).alias(c) for c in ("shown", *PLANNED, *[f"first_{c}" for c in PLANNED])],
        *[F.sum(c).alias(c) for c in ("clicks", "transactions", "cents")])
    so_far = Window.partitionBy("campaign_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = days.select(
        "campaign_id", "day", "shown", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("clicks", "transactions", "cents")],
        *[F.coalesce(F.max(c).over(so_far)[c], F.col(f"first_{c}")).alias(c) for c in PLANNED]).where("shown")
    revenue = F.col("cents") / float(10 ** MONEY_PLACES)
    return running.select("campaign_id", "day", "clicks", "transactions", revenue.alias("net_revenue"), "budget",
                          safe_ratio(revenue, F.col("budget")).alias("roas"), "roas_target")
