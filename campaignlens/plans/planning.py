"""Planning jobs: pacing, contact limits, customer segments by behaviour and a purchase forecast."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from campaignlens.operators import behaviour, contact_limits, forecast, pacing
from campaignlens.sources.tables import read_tables


def campaign_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each campaign's clicks, sales and return so far, day by day, against the plan of that day."""
    return pacing.campaign_pacing(*read_tables(
        spark, data_dir, "campaigns", "plan_revisions", "campaign_touches", "campaign_transactions").values())


def plan_contact_limits(spark: SparkSession, data_dir: str, sends: int = 2, days: int = 60) -> DataFrame:
    """Planned sends with the decision to keep or hold them, at most ``sends`` per customer in ``days`` days."""
    return contact_limits.plan_contact_limits(*read_tables(spark, data_dir, "campaign_events", "campaigns").values(),
                                              sends=sends, days=days)


def behaviour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """All customers in four segments by how they respond and buy."""
    return behaviour.behaviour_segments(*read_tables(
        spark, data_dir, "customers", "campaign_events", "campaign_transactions").values())


def purchase_forecast(spark: SparkSession, data_dir: str, cutoff: date = date(2026, 3, 1), horizon: int = 30) -> DataFrame:
    """Each customer's chance to buy within ``horizon`` days from ``cutoff``, and the revenue expected."""
    return forecast.purchase_forecast(*read_tables(
        spark, data_dir, "customers", "campaigns", "campaign_touches", "campaign_transactions").values(),
        cutoff=cutoff, horizon=horizon)
