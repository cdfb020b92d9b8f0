"""Contact limits: which planned sends to hold back so that no customer hears from too many campaigns at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.functions.dates import iso_date, strip_text
from campaignlens.operators.lookups import attach_attributes


def plan_contact_limits(events: DataFrame, campaigns: DataFrame, sends: int = 2, days: int = 60) -> DataFrame:
    """One row per campaign and customer with ``send_date`` and ``decision``.

    A send falls on its campaign's start date.  A customer's sends are decided
    by date, then campaign: ``kept`` while fewer than ``sends`` kept ones lie
    within the last ``days`` days, that day included, else ``held``.  Campaigns
    without one agreed start date are ``undated`` and count for nothing.  Ids
    are compared trimmed and in capitals.

    A customer's dated sends are at most one per plan row, so they are decided
    together, however many funnel rows there are.
    """
    def clean(column: str):
        return F.upper(strip_text(column)).alias(column)

    plan = campaigns.select(clean("campaign_id"), iso_date("start_date").alias("send_date"))
    planned = attach_attributes(
        events.where("customer_id is not null").select(clean("campaign_id"), clean("customer_id")).distinct(),
        plan, "campaign_id", ["send_date"])
    undated = F.col("send_date").isNull()
    # Sends without a date wait for nobody, so each is a group of its own.
    grouped = planned.groupBy("customer_id", F.when(undated, F.col("campaign_id")).alias("alone")).agg(
        F.array_sort(F.collect_list(F.struct("send_date", "campaign_id"))).alias("planned"))

    def decide(state, send):
        # Only the last kept dates matter, newest first.
        full = F.size(state["kept"]) >= sends
        recent = F.date_diff(send["send_date"], F.try_element_at(state["kept"], F.lit(sends))) < days
        decision = F.when(send["send_date"].isNull(), "undated").when(full & recent, "held").otherwise("kept")
        return F.struct(
            F.when(decision == "kept", F.slice(F.concat(F.array(send["send_date"]), state["kept"]), 1, sends))
            .otherwise(state["kept"]).alias("kept"),
            F.concat(state["decisions"], F.array(decision)).alias("decisions"))

    start = F.struct(F.expr("cast(array() as array<date>)").alias("kept"),
                     F.expr("cast(array() as array<string>)").alias("decisions"))
    decisions = F.aggregate("planned", start, decide, lambda state: state["decisions"])
    return (grouped.select("customer_id", F.inline(F.arrays_zip("planned", decisions.alias("decision"))))
            .select("planned.campaign_id", "customer_id", "planned.send_date", "decision"))
