"""What the timed click log says about sales: credit by click order, and channels on the way to a purchase.

Clicks and sales are first reduced to one row per customer and day, so a customer
with a large share of all clicks is left with at most one row per calendar day
before anything is ordered.  No sale is joined to the clicks before it: running
values over a customer's days carry what is needed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from campaignlens.functions.dates import iso_date
from campaignlens.functions.money import money_units
from campaignlens.functions.names import CHANNELS, canonical
from campaignlens.operators.lookups import consistent_attributes
from campaignlens.operators.sales import CENTS, current_sales
from campaignlens.session import materialize


def customer_days(newest_first: bool = False) -> WindowSpec:
    """A customer's days up to the current one, or from it on."""
    return Window.partitionBy("customer_id").orderBy(F.desc("day") if newest_first else F.asc("day"))


def distinct_clicks(touches: DataFrame) -> DataFrame:
    """Clicks of known customers with their calendar ``day``; exact repeats count once."""
    return (touches.where(F.col("customer_id").isNotNull()).select("customer_id", "campaign_id", "touched_at").distinct()
            .withColumn("day", F.col("touched_at").cast("date")))


def touch_order_attribution(touches: DataFrame, transactions: DataFrame) -> DataFrame:
    """Revenue per campaign when each sale is credited to its own campaign, or to clicks before it.

    A sale's clicks are those of the same customer up to the end of the sale day.
    Credit goes to the first click, to the last one, or in equal parts to all of
    them.  Sales without such clicks or without a valid date stay with their own
    campaign.  All four columns have the same total.
    """
    clicks = distinct_clicks(touches)
    # Whatever the number of clicks, a day keeps one entry per campaign.
    clicked = (clicks.groupBy("customer_id", "day", "campaign_id").agg(
        F.count("*").alias("clicks"), F.min("touched_at").alias("first"), F.max("touched_at").alias("last"))
        .groupBy("customer_id", "day").agg(
            F.sum("clicks").alias("clicks"), F.min(F.struct("first", "campaign_id")).alias("first"),
            F.max(F.struct("last", "campaign_id")).alias("last"),
            F.collect_list(F.struct("campaign_id", "clicks")).alias("clicked")))
    sales = current_sales(transactions).select(
        "customer_id", iso_date("transaction_date").alias("day"), "campaign_id",
        F.coalesce(money_units("net_amount"), F.lit(0)).alias("cents"))
    sold = (sales.where("day is not null").groupBy("customer_id", "day", "campaign_id").agg(F.sum("cents").alias("cents"))
            .groupBy("customer_id", "day").agg(F.sum("cents").alias("cents"),
                                               F.collect_list(F.struct("campaign_id", "cents")).alias("sold")))
    days = clicked.unionByName(sold, allowMissingColumns=True).groupBy("customer_id", "day").agg(
        *[F.max(c).alias(c) for c in ("clicks", "first", "last", "cents")],
        *[F.flatten(F.collect_list(c)).alias(c) for c in ("clicked", "sold")])
    before = (days.withColumn("clicks_before", F.coalesce(F.sum("clicks").over(customer_days()), F.lit(0)))
              .withColumn("first", F.first("first", ignorenulls=True).over(customer_days()))
              .withColumn("last", F.last("last", ignorenulls=True).over(customer_days())))
    # What one click earns: its share of every sale on its own or a later day.
    share = F.sum(F.try_divide("cents", "clicks_before")).over(customer_days(newest_first=True))
    earned = before.withColumn("each", F.coalesce(share, F.lit(0.0)))

    def credit(campaign: Column, own=0, first=0, last=0, linear=0.0) -> Column:
        amounts = {"own": own, "first": first, "last": last, "linear": linear}
        return F.struct(campaign.alias("campaign_id"), *[
            (F.lit(v) if isinstance(v, (int, float)) else v).cast("double" if k == "linear" else "long").alias(k)
            for k, v in amounts.items()])

    def unclicked(amount: Column) -> Column:
        return F.when(F.col("clicks_before") == 0, amount).otherwise(0)

    credits = earned.select(F.inline(F.concat(
        F.transform("sold", lambda s: credit(s["campaign_id"], s["cents"], *[unclicked(s["cents"])] * 3)),
        F.transform("clicked", lambda c: credit(c["campaign_id"], linear=c["clicks"] * F.col("each"))),
        F.when(F.col("cents").isNotNull() & (F.col("clicks_before") > 0), F.array(
            credit(F.col("first.campaign_id"), first=F.col("cents")),
            credit(F.col("last.campaign_id"), last=F.col("cents"))))
        .otherwise(F.array()))))
    undated = sales.where("day is null").select(F.inline(F.array(credit(F.col("campaign_id"), *[F.col("cents")] * 4))))
    named = touches.select("campaign_id").union(transactions.select("campaign_id")).distinct().select(
        F.inline(F.array(credit(F.col("campaign_id")))))
    return credits.union(undated).union(named).groupBy("campaign_id").agg(
        *[(F.sum(c) / CENTS).alias(name) for c, name in (
            ("own", "attributed_revenue"), ("first", "first_touch_revenue"), ("last", "last_touch_revenue"),
            ("linear", "linear_revenue"))])


def removal_effects(steps: dict[tuple, int]) -> dict[str | None, tuple[float | None, float | None]]:
    """(removal effect, credit) per channel of an absorbing chain.

    ``steps`` counts moves between states: "start", ("channel", name), "sale" and "loss".
    """
    states = sorted({a for a, _ in steps}, key=str)
    at = {s: i for i, s in enumerate(states)}
    leaving = np.zeros(len(states))
    moves, sale = np.zeros((len(states), len(states))), np.zeros(len(states))
    for (a, b), n in steps.items():
        leaving[at[a]] += n
        if b in at:
            moves[at[a], at[b]] += n
        elif b == "sale":
            sale[at[a]] += n
    moves, sale = moves / leaving[:, None], sale / leaving

    def reach(lost: int | None = None) -> float:
        """Probability of a sale from the start, when entering the state ``lost`` means loss."""
        kept = moves.copy()
        if lost is not None:
            kept[:, lost] = 0
        return np.linalg.solve(np.eye(len(states)) - kept, sale)[at["start"]]

    channels = [s for s in states if s != "start"]
    whole = reach() if channels and sale.any() else 0
    if not whole:
        return {name: (None, None) for _, name in channels}
    effects = {name: 1 - reach(at["channel", name]) / whole for _, name in channels}
    return {name: (float(e), float(e / sum(effects.values()))) for name, e in effects.items()}


def channel_removal_effect(touches: DataFrame, campaigns: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per channel: customers who clicked on it, and the share of buyers lost without it.

    A customer's clicks up to the day of the first purchase form a path of
    channels that ends in a sale, or in a loss if nothing was bought.  Spark
    counts the steps between channels; the chain they define has one state per
    channel, so its equations are solved on the driver.  Clicks on campaigns
    whose plan rows name no channel or several count as channel NULL.
    """
    plan = consistent_attributes(campaigns.select("campaign_id", canonical("channel", CHANNELS).alias("channel")),
                                 "campaign_id", ["channel"])
    in_day = Window.partitionBy("customer_id", "day").orderBy("touched_at", "campaign_id")
    place = F.struct("touched_at", "campaign_id", "channel")
    clicks = distinct_clicks(touches).join(plan, "campaign_id", "left").withColumn(
        "next", F.lead(F.struct("channel")).over(in_day))
    days = (clicks.groupBy("customer_id", "day", "channel", "next").agg(
        F.count("*").alias("n"), F.min(place).alias("first"), F.max(place).alias("last"))
        .groupBy("customer_id", "day").agg(
            F.min("first")["channel"].alias("first"), F.max("last")["channel"].alias("last"),
            F.collect_list(F.struct(F.struct("channel").alias("a"), F.col("next").alias("b"), "n")).alias("steps")))
    buyers = (transactions.select("customer_id", iso_date("transaction_date").alias("bought")).where("bought is not null")
              .groupBy("customer_id").agg(F.min("bought").alias("bought")))
    paths = materialize(days.join(buyers, "customer_id", "left").where("bought is null or day <= bought"), "click-paths")

    def step(a: Column, b: Column, end: Column = F.lit(None).cast("string")) -> Column:
        return F.struct(a.alias("a"), b.alias("b"), F.lit(1).cast("long").alias("n"), end.alias("end"))

    nowhere = F.lit(None).cast("struct<channel:string>")
    linked = paths.select(
        "steps", F.struct(F.col("first").alias("channel")).alias("first"),
        F.struct(F.col("last").alias("channel")).alias("last"),
        F.lag(F.struct(F.col("last").alias("channel"))).over(customer_days()).alias("previous"),
        F.when(F.lead("day").over(customer_days()).isNull(),
               F.when(F.col("bought").isNull(), "loss").otherwise("sale")).alias("end"))
    moves = linked.select(F.inline(F.concat(
        F.transform(F.filter("steps", lambda s: s["b"].isNotNull()), lambda s: F.struct(
            s["a"].alias("a"), s["b"].alias("b"), s["n"].alias("n"), F.lit(None).cast("string").alias("end"))),
        F.array(step(F.col("previous"), F.col("first"))),
        F.when(F.col("end").isNotNull(), F.array(step(F.col("last"), nowhere, F.col("end")))).otherwise(F.array()))))
    counted = moves.groupBy("a", "b", "end").agg(F.sum("n").alias("n")).collect()  # at most one row per two channels

    def state(channel, other):
        return other if channel is None else ("channel", channel["channel"])

    effects = removal_effects({(state(r["a"], "start"), state(r["b"], r["end"])): r["n"] for r in counted})
    spark = touches.sparkSession
    known = spark.createDataFrame([(name, *found) for name, found in effects.items()],
                                  "name string, removal_effect double, credit double")
    on_path = (paths.select("customer_id", F.explode("steps.a.channel").alias("channel")).distinct()
               .groupBy("channel").agg(F.count("*").alias("paths")))
    return on_path.join(known, F.col("channel").eqNullSafe(F.col("name"))).select(
        "channel", "paths", "removal_effect", "credit")
