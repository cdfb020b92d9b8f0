"""The dashboard's data model: clean dimensions, and one fact row per campaign and customer.

Funnel rows and sales are reduced to (campaign, customer) on their own, brought
to one set of columns, stacked and grouped once more, so neither fact multiplies
the other and no fact is joined to a fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlens.functions.dates import strip_text
from campaignlens.functions.money import money_units
from campaignlens.functions.names import CHANNELS, SEGMENTS, canonical
from campaignlens.operators.lookups import consistent_attributes
from campaignlens.operators.sales import CENTS, current_sales


def clean_id(name: str) -> Column:
    """An id without outer white space, in capitals."""
    return F.upper(strip_text(name)).alias(name)


def campaign_dimension(campaigns: DataFrame) -> DataFrame:
    """One row per campaign id with the ``channel`` its rows agree on."""
    return consistent_attributes(campaigns.select(clean_id("campaign_id"), canonical("channel", CHANNELS).alias("channel")),
                                 "campaign_id", ["channel"])


def customer_dimension(customers: DataFrame) -> DataFrame:
    """One row per customer id with the segment and loyalty its rows agree on."""
    segment = canonical("customer_segment", SEGMENTS).alias("customer_segment")
    return consistent_attributes(customers.select(clean_id("customer_id"), segment, "loyalty_member"),
                                 "customer_id", ["customer_segment", "loyalty_member"])


def funnel_fact(events: DataFrame) -> DataFrame:
    """One row per campaign and customer reached: the funnel stages that any of its rows shows."""
    def seen(flag: str) -> Column:
        return F.max(F.coalesce(flag, F.lit(False))).alias(flag)
    return (events.select(clean_id("campaign_id"), clean_id("customer_id"), "opened", "clicked", "converted")
            .where("campaign_id is not null and customer_id is not null").groupBy("campaign_id", "customer_id")
            .agg(F.lit(True).alias("reached"), seen("opened"), seen("clicked"), seen("converted")))


def sales_fact(transactions: DataFrame) -> DataFrame:
    """One row per campaign and buyer: current sales and their net amount in cents."""
    return (current_sales(transactions).select(clean_id("campaign_id"), clean_id("customer_id"), "net_amount")
            .where("campaign_id is not null and customer_id is not null").groupBy("campaign_id", "customer_id")
            .agg(F.count("*").alias("transactions"), F.coalesce(F.sum(money_units("net_amount")), F.lit(0)).alias("cents")))


def customer_facts(funnel: DataFrame, sales: DataFrame, campaigns: DataFrame, customers: DataFrame) -> DataFrame:
    """What each customer did and bought in each campaign, with the attributes of both dimensions."""
    def stage(name: str) -> Column:
        return F.coalesce(F.max(name), F.lit(False)).alias(name)

    def total(name: str) -> Column:
        return F.coalesce(F.max(name), F.lit(0))

    pairs = funnel.unionByName(sales, allowMissingColumns=True).groupBy("campaign_id", "customer_id").agg(
        stage("reached"), stage("opened"), stage("clicked"), stage("converted"),
        total("transactions").alias("transactions"), (total("cents") / CENTS).alias("net_revenue"))
    return pairs.join(campaigns, "campaign_id", "left").join(customers, "customer_id", "left").select(
        "campaign_id", "customer_id", "channel", "customer_segment", "loyalty_member", "reached", "opened", "clicked",
        "converted", "transactions", "net_revenue")
