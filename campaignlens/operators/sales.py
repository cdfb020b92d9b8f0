"""Exported sales over time: current versions, figures as once reported, and an account of every row.

A transaction id can be exported again: unchanged, corrected, or in rows that
contradict each other.  All reductions here group by id first, with partial
aggregation, so an id or campaign that holds a large share of the rows is
reduced inside the tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.functions.dates import iso_date
from campaignlens.functions.money import MONEY_PLACES, money_units
from campaignlens.operators.cleaning import current_versions, version_state

CENTS = float(10 ** MONEY_PLACES)


def current_sales(transactions: DataFrame) -> DataFrame:
    """The latest export of every transaction id; ids whose latest exports differ are left out."""
    return current_versions(version_state(transactions))[0].select(*transactions.columns)


def revenue_as_reported(transactions: DataFrame) -> DataFrame:
    """Sales and revenue of each sale month as they stood at the end of every month with exports.

    For each id only the last export in a month can be current at its end.  It
    counts from that month on and ends what the id counted before, so every
    export month gets a plus and a minus, and running sums over these few changes
    give all month ends; nothing is counted again per month.  An id whose latest
    exports contradict each other counts nowhere until a later export settles it.
    """
    month = F.trunc(F.col("exported_at").cast("date"), "month")
    states = version_state(transactions.withColumn("as_of_month", month), key=["transaction_id", "as_of_month"])
    settled = F.col("hi.row").eqNullSafe(F.col("lo.row"))
    counted = F.when(settled, F.struct(
        F.trunc(iso_date("hi.row.transaction_date"), "month").alias("sale_month"), F.lit(1).alias("transactions"),
        F.coalesce(money_units("hi.row.net_amount"), F.lit(0)).alias("cents")))
    by_time = Window.partitionBy("transaction_id").orderBy("as_of_month")
    steps = states.select("transaction_id", "as_of_month", counted.alias("now")).withColumn(
        "before", F.lag("now").over(by_time))

    def change(version: str, sign: int):
        v = F.col(version)
        return F.struct(v["sale_month"].alias("sale_month"),
                        F.coalesce(sign * v["transactions"], F.lit(0)).alias("transactions"),
                        F.coalesce(sign * v["cents"], F.lit(0)).alias("cents"))

    changes = (steps.select("as_of_month", F.inline(F.array(change("now", 1), change("before", -1))))
               .groupBy("as_of_month", "sale_month")
               .agg(F.sum("transactions").alias("transactions"), F.sum("cents").alias("cents")))
    # One value per calendar month.
    months = F.array(*[F.lit(r[0]) for r in transactions.select(month).distinct().collect()])
    later = F.filter(months.cast("array<date>"), lambda m: m >= F.col("as_of_month"))
    return (changes.select(F.explode(later).alias("as_of_month"), "sale_month", "transactions", "cents")
            .groupBy("as_of_month", "sale_month").agg(
                F.sum("transactions").alias("transactions"), (F.sum("cents") / CENTS).alias("net_revenue"))
            .where("transactions > 0"))


OUTCOMES = ("repeated", "conflicting", "superseded", "unknown_campaign", "ambiguous_campaign", "reported")


def revenue_reconciliation(transactions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Rows and net amount of all exported rows by the first outcome that applies.

    ``repeated``: copies of another row.  ``conflicting``: rows of an id whose latest
    exports differ.  ``superseded``: rows with a later export.  ``unknown_campaign`` and
    ``ambiguous_campaign``: current rows whose campaign is missing from the plan
    or has differing plan rows.  ``reported``: the rest, which the cleaned report sums up.
    """
    cents = F.coalesce(money_units("net_amount"), F.lit(0))
    rows = transactions.groupBy(*transactions.columns).agg(F.count("*").alias("copies"))
    exports = rows.groupBy("transaction_id", "exported_at").agg(
        F.count("*").alias("rows"), F.sum(cents).alias("cents"), F.min("campaign_id").alias("campaign_id"),
        F.sum(F.col("copies") - 1).alias("extra"), F.sum((F.col("copies") - 1) * cents).alias("extra_cents"))
    ids = exports.groupBy("transaction_id").agg(
        F.max(F.struct("exported_at", "rows", "cents", "campaign_id")).alias("last"),
        *[F.sum(c).alias(c) for c in ("rows", "cents", "extra", "extra_cents")])

    def part(outcome, rows, cents):
        return F.struct(outcome.alias("outcome"), rows.alias("rows"), cents.alias("cents"))

    clash, last = F.col("last.rows") > 1, F.col("last")
    parts = F.array(
        part(F.lit("repeated"), F.col("extra"), F.col("extra_cents")),
        part(F.when(clash, F.lit("conflicting")).otherwise(F.lit("superseded")),
             F.when(clash, F.col("rows")).otherwise(F.col("rows") - 1),
             F.when(clash, F.col("cents")).otherwise(F.col("cents") - last["cents"])),
        part(F.lit(None).cast("string"), F.when(clash, 0).otherwise(1), F.when(clash, 0).otherwise(last["cents"])))
    totals = (ids.select(last["campaign_id"].alias("campaign_id"), F.inline(parts))
              .groupBy("outcome", F.when(F.col("outcome").isNull(), F.col("campaign_id")).alias("campaign_id"))
              .agg(F.sum("rows").alias("rows"), F.sum("cents").alias("cents")))
    plan = campaigns.distinct().groupBy("campaign_id").agg(F.when(F.count("*") > 1, F.lit("ambiguous_campaign"))
                                                           .otherwise(F.lit("reported")).alias("plan"))
    found = totals.join(plan, "campaign_id", "left").select(
        F.coalesce("outcome", "plan", F.lit("unknown_campaign")).alias("outcome"), "rows", "cents")
    none = transactions.sparkSession.createDataFrame([(o, 0, 0) for o in OUTCOMES],
                                                     "outcome string, rows long, cents long")
    return found.union(none).groupBy("outcome").agg(
        F.sum("rows").alias("rows"), (F.sum("cents") / CENTS).alias("net_amount"))
