"""Customer- and sales-level analysis over the fact tables.

Every query here is a grouped aggregate, a semi/anti or lookup join, or a
window partitioned by a key; fact rows are never collected.  Attribute
lookups go through ``lookups.attach_attributes`` so repeated dimension rows
never multiply fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.functions.dates import iso_date, strip_text
from campaignlens.functions.money import money_mean, money_sum
from campaignlens.functions.ratios import safe_ratio
from campaignlens.operators.lookups import attach_attributes
from campaignlens.session import materialize


def _money0(c: str):
    return F.coalesce(money_sum(c), F.lit(0.0))


def customer_value(transactions: DataFrame) -> DataFrame:
    """Per buyer: distinct transactions and campaigns, net revenue, first and last sale day."""
    sale = iso_date("transaction_date")
    return (transactions.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(
                F.count_distinct("transaction_id").alias("transactions"),
                F.count_distinct("campaign_id").alias("campaigns"),
                _money0("net_amount").alias("net_revenue"),
                F.min(sale).alias("first_purchase"),
                F.max(sale).alias("last_purchase")))


def top_customers_per_campaign(transactions: DataFrame, k: int = 5) -> DataFrame:
    """The k buyers with the highest net spend per campaign (ties by id).

    Spend is first reduced to one row per (campaign, buyer) with partial
    aggregation; the top-k window then runs over that reduced table, and the
    literal limit lets Spark keep only k rows per campaign before the final
    window.
    """
    spend = (transactions.where(F.col("customer_id").isNotNull())
             .groupBy("campaign_id", "customer_id")
             .agg(_money0("net_amount").alias("net_revenue")))
    w = Window.partitionBy("campaign_id").orderBy(F.desc("net_revenue"), F.asc("customer_id"))
    return (spend.withColumn("position", F.row_number().over(w).cast("int"))
                 .where(F.col("position") <= k)
                 .select("campaign_id", "position", "customer_id", "net_revenue"))


def contact_frequency(events: DataFrame) -> DataFrame:
    """Per recipient: distinct campaigns received, opened, clicked and converted."""
    def distinct_when(flag: str):
        return F.count_distinct(F.when(F.col(flag), F.col("campaign_id")))
    return (events.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(
                F.count_distinct("campaign_id").alias("campaigns_received"),
                distinct_when("opened").alias("campaigns_opened"),
                distinct_when("clicked").alias("campaigns_clicked"),
                distinct_when("converted").alias("campaigns_converted")))


def audience_overlap(events: DataFrame) -> DataFrame:
    """Shared recipients for every pair of campaigns whose audiences intersect.

    Pairs are generated per customer from the campaigns that reached that
    customer; only pairs that actually share someone are produced.  A
    customer's campaign list is bounded by the number of campaigns (not the
    data size), and the per-pair counts are combined with partial
    aggregation.
    """
    audience = (events.where(F.col("customer_id").isNotNull() & F.col("campaign_id").isNotNull())
                .select("campaign_id", "customer_id").distinct())
    sizes = audience.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("audience"))
    a = audience.select(F.col("campaign_id").alias("campaign_a"), "customer_id")
    b = audience.select(F.col("campaign_id").alias("campaign_b"), "customer_id")
    pairs = (a.join(b, "customer_id").where(F.col("campaign_a") < F.col("campaign_b"))
              .groupBy("campaign_a", "campaign_b").agg(F.count(F.lit(1)).alias("shared_customers")))
    sa = sizes.select(F.col("campaign_id").alias("campaign_a"), F.col("audience").alias("audience_a"))
    sb = sizes.select(F.col("campaign_id").alias("campaign_b"), F.col("audience").alias("audience_b"))
    out = pairs.join(sa, "campaign_a").join(sb, "campaign_b")
    return out.select(
        "campaign_a", "campaign_b", "shared_customers", "audience_a", "audience_b",
        safe_ratio("shared_customers",
                   F.col("audience_a") + F.col("audience_b") - F.col("shared_customers")).alias("jaccard"))


def audience_overlap_by_segment(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Shared recipients of every pair of campaigns, by the recipients' own segment (NULL is one of them).

    Each recipient's campaigns are gathered once, at most the whole plan, and every
    pair is read off that list.
    """
    reached = (events.where("customer_id is not null and campaign_id is not null").groupBy("customer_id")
               .agg(F.array_sort(F.collect_set("campaign_id")).alias("campaigns")))
    known = materialize(attach_attributes(reached, customers, "customer_id", ["customer_segment"]), "recipients")
    sizes = known.select("customer_segment", F.explode("campaigns").alias("campaign_id")).groupBy(
        "campaign_id", "customer_segment").agg(F.count("*").alias("audience"))
    later = F.slice("campaigns", F.col("at") + 2, F.size("campaigns"))
    pairs = (known.select("customer_segment", "campaigns", F.posexplode("campaigns").alias("at", "campaign_a"))
             .select("campaign_a", "customer_segment", F.explode(later).alias("campaign_b"))
             .groupBy("campaign_a", "campaign_b", "customer_segment").agg(F.count("*").alias("shared_customers")))
    for side in ("a", "b"):
        own = sizes.select(F.col("campaign_id").alias(f"campaign_{side}"), F.col("customer_segment").alias("segment"),
                           F.col("audience").alias(f"audience_{side}"))
        pairs = pairs.join(own, (pairs[f"campaign_{side}"] == own[f"campaign_{side}"])
                           & pairs["customer_segment"].eqNullSafe(own["segment"])).drop(own[f"campaign_{side}"], "segment")
    return pairs.select("campaign_a", "campaign_b", "customer_segment", "shared_customers", "audience_a", "audience_b",
                        safe_ratio("shared_customers", F.expr("audience_a + audience_b - shared_customers")).alias("jaccard"))


def cohort_retention(transactions: DataFrame) -> DataFrame:
    """Monthly first-purchase cohorts and how many members bought in each later month."""
    dated = (transactions.where(F.col("customer_id").isNotNull())
             .select("customer_id", F.trunc(iso_date("transaction_date"), "month").alias("month"))
             .where(F.col("month").isNotNull()).distinct())
    first = dated.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (dated.join(first, "customer_id")
              .withColumn("months_since", F.months_between("month", "cohort_month").cast("int"))
              .groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("buyers")))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "buyers", "cohort_size",
        safe_ratio("buyers", "cohort_size").alias("retention"))


def target_segment_fit(campaigns: DataFrame, events: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of each campaign's recipient rows whose customer belongs to its target segment.

    The match is an exact join on (customer id, segment) between the
    recipients' customer rows and the campaign's target segments, reduced to
    a per-row flag; recipient rows are counted per campaign.
    """
    plan_ids = campaigns.select("campaign_id").where(F.col("campaign_id").isNotNull()).distinct()
    targets = campaigns.select("campaign_id", F.col("target_segment").alias("_seg")) \
                       .where(F.col("_seg").isNotNull()).distinct()
    cust_segs = customers.select("customer_id", F.col("customer_segment").alias("_seg")) \
                         .where(F.col("_seg").isNotNull() & F.col("customer_id").isNotNull()).distinct()
    # (campaign, customer) pairs that are in target: both exact joins are on keys.
    recipients = events.select("campaign_id", "customer_id").join(plan_ids, "campaign_id", "left_semi")
    in_target = (recipients.where(F.col("customer_id").isNotNull()).select("campaign_id", "customer_id").distinct()
                 .join(cust_segs, "customer_id").join(targets, ["campaign_id", "_seg"])
                 .select("campaign_id", "customer_id").distinct()
                 .withColumn("_in", F.lit(True)))
    counts = (recipients.join(in_target, ["campaign_id", "customer_id"], "left")
              .groupBy("campaign_id").agg(F.count(F.lit(1)).alias("recipients"),
                                          F.count_if(F.col("_in").isNotNull()).alias("in_target")))
    return (plan_ids.join(counts, "campaign_id", "left")
            .select("campaign_id",
                    F.coalesce("recipients", F.lit(0)).alias("recipients"),
                    F.coalesce("in_target", F.lit(0)).alias("in_target"),
                    safe_ratio("in_target", "recipients").alias("in_target_share")))


def segment_revenue(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales by the buyer's own segment (NULL for unknown or conflicting buyers)."""
    enriched = attach_attributes(transactions, customers, "customer_id", ["customer_segment"])
    return enriched.groupBy("customer_segment").agg(
        F.count_distinct("customer_id").alias("buyers"),
        F.count_distinct("transaction_id").alias("transactions"),
        _money0("net_amount").alias("net_revenue"))


def loyalty_performance(customers: DataFrame, events: DataFrame, transactions: DataFrame) -> DataFrame:
    """Recipients, conversions and sales of loyalty members, non-members and unknowns."""
    groups = F.array(F.lit(True), F.lit(False), F.lit(None).cast("boolean"))
    funnel = (attach_attributes(events, customers, "customer_id", ["loyalty_member"])
              .groupBy("loyalty_member").agg(F.count(F.lit(1)).alias("recipients"),
                                             F.count_if(F.col("converted")).alias("converted")))
    sales = (attach_attributes(transactions, customers, "customer_id", ["loyalty_member"])
             .groupBy("loyalty_member").agg(
                 F.count_distinct("transaction_id").alias("transactions"),
                 money_sum("net_amount").alias("net_revenue"),
                 money_mean("net_amount").alias("average_order_value")))
    spine = funnel.sparkSession.range(1).select(F.explode(groups).alias("loyalty_member"))
    key = "loyalty_member"
    out = (spine.join(funnel, spine[key].eqNullSafe(funnel[key]), "left")
                .join(sales, spine[key].eqNullSafe(sales[key]), "left"))
    return out.select(
        spine[key].alias(key),
        F.coalesce(funnel["recipients"], F.lit(0)).alias("recipients"),
        F.coalesce(funnel["converted"], F.lit(0)).alias("converted"),
        safe_ratio(funnel["converted"], funnel["recipients"]).alias("conversion_rate"),
        F.coalesce(sales["transactions"], F.lit(0)).alias("transactions"),
        F.coalesce(sales["net_revenue"], F.lit(0.0)).alias("net_revenue"),
        sales["average_order_value"].alias("average_order_value"))


def conversion_purchase_reconciliation(events: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per campaign: converted recipients versus buyers, and who is in only one set."""
    converted = (events.where(F.col("converted") & F.col("customer_id").isNotNull()
                              & F.col("campaign_id").isNotNull())
                 .select("campaign_id", "customer_id").distinct().withColumn("_conv", F.lit(True)))
    buyers = (transactions.where(F.col("customer_id").isNotNull() & F.col("campaign_id").isNotNull())
              .select("campaign_id", "customer_id").distinct().withColumn("_buy", F.lit(True)))
    both = converted.join(buyers, ["campaign_id", "customer_id"], "full")
    conv, buy = F.col("_conv").isNotNull(), F.col("_buy").isNotNull()
    counted = both.groupBy("campaign_id").agg(
        F.count_if(conv).alias("converted_customers"),
        F.count_if(buy).alias("buyers"),
        F.count_if(conv & buy).alias("converted_with_purchase"),
        F.count_if(conv & ~buy).alias("converted_without_purchase"),
        F.count_if(buy & ~conv).alias("buyers_without_conversion"))
    # Campaigns that appear in either table only with NULL customers still get a row.
    all_ids = (events.select("campaign_id").unionByName(transactions.select("campaign_id"))
               .where(F.col("campaign_id").isNotNull()).distinct())
    cols = ["converted_customers", "buyers", "converted_with_purchase",
            "converted_without_purchase", "buyers_without_conversion"]
    return all_ids.join(counted, "campaign_id", "left").select(
        "campaign_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols])


def segment_funnel(events: DataFrame, campaigns: DataFrame, customers: DataFrame) -> DataFrame:
    """Funnel counts and rates by channel and the recipient's own segment."""
    enriched = attach_attributes(events, campaigns, "campaign_id", ["channel"])
    enriched = attach_attributes(enriched, customers, "customer_id", ["customer_segment"])
    counts = enriched.groupBy("channel", "customer_segment").agg(
        F.count(F.lit(1)).alias("sent"), F.count_if(F.col("opened")).alias("opened"),
        F.count_if(F.col("clicked")).alias("clicked"), F.count_if(F.col("converted")).alias("converted"))
    return counts.select("channel", "customer_segment", "sent", "opened", "clicked", "converted",
                         safe_ratio("opened", "sent").alias("open_rate"),
                         safe_ratio("clicked", "opened").alias("click_rate"),
                         safe_ratio("converted", "sent").alias("conversion_rate"))


REFUND_STATUS = "refunded"


def refund_summary(transactions: DataFrame) -> DataFrame:
    """Per attributed campaign: rows, refunds, refunded amount and refund share."""
    refund = F.lower(strip_text("status")) == REFUND_STATUS
    refunded_net = F.when(refund, -F.col("net_amount"))
    counted = transactions.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(refund, F.lit(False))).alias("refunds"),
        F.coalesce(money_sum(refunded_net), F.lit(0.0)).alias("refunded_amount"))
    return counted.withColumn("refund_share", safe_ratio("refunds", "rows"))


def daily_revenue(transactions: DataFrame) -> DataFrame:
    """Rows, distinct transactions and net revenue per sale day and campaign."""
    return (transactions.withColumn("sale_date", iso_date("transaction_date"))
            .groupBy("sale_date", "campaign_id").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct("transaction_id").alias("transactions"),
                _money0("net_amount").alias("net_revenue")))


ATTRIBUTION_WINDOW_DAYS = 7


def attribution_window_check(transactions: DataFrame, campaigns: DataFrame,
                             window_days: int = ATTRIBUTION_WINDOW_DAYS) -> DataFrame:
    """Per campaign: sales inside, after and before the window following its end date.

    A campaign's end is known only when all its plan rows give the same valid
    date.
    """
    end = iso_date("end_date")
    ends = (campaigns.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id")
            .agg(F.when((F.count(end) == F.count(F.lit(1))) & (F.min(end) == F.max(end)),
                        F.min(end)).alias("_end")))
    lag = F.datediff(iso_date("transaction_date"), F.col("_end"))
    joined = transactions.join(ends, "campaign_id", "left").withColumn("_lag", lag)
    return joined.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_lag").between(0, window_days)).alias("in_window"),
        F.count_if(F.col("_lag") > window_days).alias("late"),
        F.count_if(F.col("_lag") < 0).alias("early"),
        F.count_if(F.col("_lag").isNull()).alias("undated"))


def transaction_drill_through(transactions: DataFrame, campaigns: DataFrame,
                              customers: DataFrame) -> DataFrame:
    """Each sale with its campaign's name and channel and its buyer's segment and loyalty."""
    out = attach_attributes(transactions, campaigns, "campaign_id", ["campaign_name", "channel"])
    out = attach_attributes(out, customers, "customer_id", ["customer_segment", "loyalty_member"])
    return out.select("transaction_id", "exported_at", "campaign_id", "customer_id",
                      iso_date("transaction_date").alias("sale_date"), "status", "net_amount",
                      "campaign_name", "channel", "customer_segment", "loyalty_member")
