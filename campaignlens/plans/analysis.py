"""Analysis jobs: customers, sales, approximations, models, pricing and audiences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campaignlens.operators import analysis as A
from campaignlens.operators import approx as X
from campaignlens.operators import audiences, click_paths, customer_facts, modeling, pricing, sales
from campaignlens.session import work_dir
from campaignlens.sources.files import save_table
from campaignlens.sources.tables import read_table, read_tables


def _t(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    tables = read_tables(spark, data_dir, *names)
    return [tables[n] for n in names]


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer: purchases, campaigns, net revenue, first and last purchase."""
    return A.customer_value(read_table(spark, data_dir, "campaign_transactions"))


def top_customers_per_campaign(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k buyers with the highest net spend in each campaign."""
    return A.top_customers_per_campaign(read_table(spark, data_dir, "campaign_transactions"), k)


def contact_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: campaigns received, opened, clicked and converted."""
    return A.contact_frequency(read_table(spark, data_dir, "campaign_events"))


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared recipients of every pair of campaigns whose audiences intersect."""
    return A.audience_overlap(read_table(spark, data_dir, "campaign_events"))


def audience_overlap_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared recipients of every pair of campaigns by the recipients' own segment."""
    return A.audience_overlap_by_segment(*_t(spark, data_dir, "campaign_events", "customers"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly first-purchase cohorts and their repeat buyers per later month."""
    return A.cohort_retention(read_table(spark, data_dir, "campaign_transactions"))


def target_segment_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each campaign's recipients in its target segment."""
    return A.target_segment_fit(*_t(spark, data_dir, "campaigns", "campaign_events", "customers"))


def segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by the buyer's own segment."""
    return A.segment_revenue(*_t(spark, data_dir, "campaign_transactions", "customers"))


def loyalty_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel and sales of loyalty members, non-members and unknown buyers."""
    return A.loyalty_performance(*_t(spark, data_dir, "customers", "campaign_events",
                                     "campaign_transactions"))


def conversion_purchase_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign: converted recipients versus attributed buyers."""
    return A.conversion_purchase_reconciliation(*_t(spark, data_dir, "campaign_events",
                                                    "campaign_transactions"))


def segment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel by channel and the recipient's own segment."""
    return A.segment_funnel(*_t(spark, data_dir, "campaign_events", "campaigns", "customers"))


def refund_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refund count, amount and share per attributed campaign."""
    return A.refund_summary(read_table(spark, data_dir, "campaign_transactions"))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue and sales per sale day and campaign."""
    return A.daily_revenue(read_table(spark, data_dir, "campaign_transactions"))


def attribution_window_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales inside, after and before the 0-7 day window after campaign end."""
    return A.attribution_window_check(*_t(spark, data_dir, "campaign_transactions", "campaigns"))


def transaction_drill_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale with campaign name and channel and buyer segment and loyalty."""
    return A.transaction_drill_through(*_t(spark, data_dir, "campaign_transactions",
                                           "campaigns", "customers"))


def approx_distinct_purchasers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers per campaign."""
    return X.approx_distinct_purchasers(read_table(spark, data_dir, "campaign_transactions"))


def approx_reach_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct recipients per channel."""
    return X.approx_reach_by_channel(*_t(spark, data_dir, "campaign_events", "campaigns"))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of signed order value per campaign."""
    return X.approx_order_value_quantiles(read_table(spark, data_dir, "campaign_transactions"))


def approx_heavy_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers with an outsized share of transaction rows."""
    return X.approx_heavy_buyers(read_table(spark, data_dir, "campaign_transactions"))


def conversion_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion score for every funnel row from channel, segment and loyalty."""
    return modeling.conversion_propensity(*_t(spark, data_dir, "campaign_events", "campaigns",
                                              "customers"))


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue shared among all campaigns that reached each buyer."""
    return modeling.multi_touch_attribution(*_t(spark, data_dir, "campaign_events",
                                                "campaign_transactions", "campaigns"))


def touch_order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per campaign by the buyers' first, last or all clicks before each sale."""
    return click_paths.touch_order_attribution(*_t(spark, data_dir, "campaign_touches", "campaign_transactions"))


def channel_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel, the share of buyers who would be lost without it."""
    return click_paths.channel_removal_effect(*_t(spark, data_dir, "campaign_touches", "campaigns",
                                                  "campaign_transactions"))


def revenue_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale month's revenue as it stood at every later month end."""
    return sales.revenue_as_reported(read_table(spark, data_dir, "campaign_transactions"))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exported sales row accounted for: reported, or why not."""
    return sales.revenue_reconciliation(*_t(spark, data_dir, "campaign_transactions", "campaigns"))


def causal_campaign_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental revenue per campaign against segment-matched non-recipients."""
    return modeling.causal_campaign_impact(*_t(spark, data_dir, "campaign_events",
                                               "campaign_transactions", "customers", "campaigns"))


def price_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced, dated and numbered transactions from checkout orders."""
    return pricing.price_conversions(*_t(spark, data_dir, "conversion_orders", "campaigns", "customers"))


def price_conversions_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced, dated and numbered transactions, with lookups first reduced to one row per id."""
    return pricing.price_conversions_clean(*_t(spark, data_dir, "conversion_orders", "campaigns", "customers"))


def reprice_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported sales whose stored discount or net differs from the recomputed one."""
    return pricing.reprice_transactions(*_t(spark, data_dir, "campaign_transactions", "customers"))


def build_audiences(spark: SparkSession, data_dir: str, cap: int = audiences.AUDIENCE_CAP,
                    seed: int = audiences.AUDIENCE_SEED) -> DataFrame:
    """Each campaign's send list of up to ``cap`` target-segment customers."""
    return audiences.build_audiences(*_t(spark, data_dir, "customers", "campaigns"), cap=cap, seed=seed)


def second_wave_audiences(spark: SparkSession, data_dir: str, cap: int = audiences.AUDIENCE_CAP,
                          seed: int = audiences.AUDIENCE_SEED) -> DataFrame:
    """Each campaign's earlier recipients and up to ``cap`` new customers of its target segment."""
    return audiences.second_wave_audiences(*_t(spark, data_dir, "customers", "campaigns", "campaign_events"),
                                           cap=cap, seed=seed)


def build_semantic_model(spark: SparkSession, data_dir: str, tables_dir: str | None = None,
                         database: str | None = None) -> DataFrame:
    """The dashboard's data model as named tables; returns what each customer did and bought per campaign.

    Saves ``dim_campaign``, ``dim_customer``, ``fact_funnel``, ``fact_sales`` and, joined from
    them, ``customer_campaigns``, replacing earlier versions.
    """
    location = tables_dir or work_dir(spark, "semantic_model", fresh=True)
    prefix = f"{database}." if database else ""
    tables = read_tables(spark, data_dir, "campaigns", "customers", "campaign_events", "campaign_transactions")

    def saved(name: str, frame: DataFrame) -> DataFrame:
        save_table(frame, prefix + name, f"{location}/{name}")
        return spark.table(prefix + name)

    campaigns = saved("dim_campaign", customer_facts.campaign_dimension(tables["campaigns"]))
    customers = saved("dim_customer", customer_facts.customer_dimension(tables["customers"]))
    funnel = saved("fact_funnel", customer_facts.funnel_fact(tables["campaign_events"]))
    sold = saved("fact_sales", customer_facts.sales_fact(tables["campaign_transactions"]))
    return saved("customer_campaigns", customer_facts.customer_facts(funnel, sold, campaigns, customers))
