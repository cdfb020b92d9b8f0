"""Purchase forecast: who will buy in the coming weeks, from clicks, the campaign plan and earlier sales.

Sales follow the end of a campaign, so what counts is which campaigns a customer
has clicked and how far these have come.  Three rates are learned from earlier
forecast days, as they would have looked then: sales per earlier click by the
campaign's stage, sales to customers who had not clicked yet, and repeat
purchases by how much a customer bought lately.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.functions.dates import iso_date
from campaignlens.functions.money import MONEY_PLACES, money_units
from campaignlens.functions.names import SEGMENTS, canonical
from campaignlens.operators.lookups import consistent_attributes
from campaignlens.operators.sales import current_sales
from campaignlens.session import materialize

#: Earlier forecast days to learn from, one horizon apart.
PAST = 6
#: Clicks at the average rate that every stage starts with.
PRIOR = 50.0
#: Days of a customer's purchases that count as lately.
LATELY = 90


def purchase_forecast(customers: DataFrame, campaigns: DataFrame, touches: DataFrame, transactions: DataFrame,
                      cutoff: date, horizon: int = 30) -> DataFrame:
    """``buy_probability`` and ``expected_revenue`` for every distinct customer id.

    Both concern sales dated from ``cutoff`` to ``horizon`` - 1 days later.  Only
    clicks made and sales exported before ``cutoff`` are used.
    """
    days = F.explode(F.array(*[F.lit(cutoff - timedelta(horizon * k)) for k in range(PAST + 1)])).alias("asked")
    ahead = F.date_diff("sold_on", "asked")
    coming = (ahead >= 0) & (ahead < horizon)
    learned = F.col("asked") < F.lit(cutoff)

    def count(condition):
        return F.sum(F.when(condition, 1).otherwise(0))

    clicks = materialize(
        touches.where((F.col("touched_at") < F.lit(cutoff).cast("timestamp_ntz")) & F.col("customer_id").isNotNull())
        .groupBy("customer_id", "campaign_id").agg(F.to_date(F.min("touched_at")).alias("clicked_on")), "first-clicks")
    sales = materialize(
        current_sales(transactions.where(F.col("exported_at") < F.lit(cutoff).cast("timestamp_ntz")))
        .select("customer_id", "campaign_id", iso_date("transaction_date").alias("sold_on"),
                F.to_date("exported_at").alias("exported_on"), money_units("net_amount").alias("cents"))
        .where("sold_on is not null").join(clicks, ["customer_id", "campaign_id"], "left"), "known-sales")
    people = materialize(consistent_attributes(
        customers.select("customer_id", canonical("customer_segment", SEGMENTS).alias("segment")), "customer_id", ["segment"]), "people")
    plan = consistent_attributes(campaigns.select("campaign_id", iso_date("end_date").alias("ends_on"), canonical(
        "target_segment", SEGMENTS).alias("segment")), "campaign_id", ["ends_on", "segment"])

    # Campaigns as they stood on every forecast day: clicks and sales so far, sales to come.
    clicked = clicks.groupBy("campaign_id", "clicked_on").count().select("*", days).where("clicked_on < asked").groupBy(
        "campaign_id", "asked").agg(F.sum("count").alias("clickers"))
    before = F.coalesce(F.col("clicked_on") < F.col("asked"), F.lit(False))
    sold = sales.select("*", days).groupBy("campaign_id", "asked").agg(
        count(F.col("exported_on") < F.col("asked")).alias("sold"), count(coming & before).alias("to_clickers"),
        count(coming & ~before).alias("to_others"))
    left = F.date_diff("ends_on", "asked")
    stages = materialize(
        plan.select("*", days).join(clicked, ["campaign_id", "asked"], "left").join(sold, ["campaign_id", "asked"], "left")
        .fillna(0, ["clickers", "sold", "to_clickers", "to_others"])
        .withColumns({"week": F.coalesce(F.greatest(F.lit(-8), F.least(F.lit(8), F.floor(left / 7))), F.lit(99)),
                      "started": F.col("sold") * 20 >= F.greatest("clickers", F.lit(1)),
                      "due": F.coalesce((left >= -7) & (left < horizon), F.lit(False))}), "campaign-stages")

    average = stages.where(learned).agg(F.try_divide(F.sum("to_clickers"), F.sum("clickers"))).first()[0] or 0.0
    rates = stages.where(learned).groupBy("week", "started").agg(F.sum("to_clickers").alias("bought"), F.sum("clickers").alias("of"))
    now = stages.where(~learned)
    by_campaign = now.join(rates, ["week", "started"], "left").select(
        "campaign_id", ((F.coalesce("bought", F.lit(0)) + PRIOR * average) / (F.coalesce("of", F.lit(0)) + PRIOR)).alias("rate"))
    from_clicks = clicks.join(by_campaign, "campaign_id").groupBy("customer_id").agg(F.sum("rate").alias("by_clicks"))

    # Sales to customers who had not clicked yet, per member of the target segment and campaign that is due.
    members = people.groupBy("segment").agg(F.count("*").alias("members"))
    per_member = stages.where(learned & F.col("due")).join(members, "segment").agg(
        F.try_divide(F.sum("to_others"), F.sum("members"))).first()[0] or 0.0
    from_plan = now.where("due").groupBy("segment").agg((F.count("*") * per_member).alias("by_plan"))

    # Customers who bought lately, by powers of two.
    lately = sales.select("*", days).groupBy("customer_id", "asked").agg(
        count((F.col("exported_on") < F.col("asked")) & (ahead < 0) & (ahead >= -LATELY)).alias("lately"),
        count(coming).alias("bought")).where("lately > 0").withColumn("level", F.floor(F.log2("lately")))
    repeats = lately.where(learned).groupBy("level").agg(F.avg("bought").alias("by_history"))
    from_history = lately.where(~learned).join(repeats, "level").select("customer_id", "by_history")

    value = max(0.0, sales.agg(F.try_divide(F.sum("cents"), F.count("*"))).first()[0] or 0.0) / 10 ** MONEY_PLACES
    expected = F.coalesce("by_clicks", F.lit(0.0)) + F.greatest(F.coalesce("by_plan", F.lit(0.0)), F.coalesce("by_history", F.lit(0.0)))
    return (people.join(from_clicks, "customer_id", "left").join(from_history, "customer_id", "left")
            .join(from_plan, "segment", "left")
            .select("customer_id", (1 - F.exp(-expected)).alias("buy_probability"), (expected * value).alias("expected_revenue")))
