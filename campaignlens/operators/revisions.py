"""Applying plan revisions to the campaign plan.

Applying revisions one after another in (revised_at, source_file, value)
order, where a non-NULL field replaces the current value, leaves each field
at the value of its *last* non-NULL revision.  So the merge is one grouped
aggregate per campaign: for every field, the maximum of
``struct(revised_at, source_file, value)`` over revisions where the field is
set.  A maximum is order-independent and idempotent: exact repeats, batch
splits and re-runs cannot change the result, and the same aggregate serves
as streaming state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REVISED_FIELDS = ("budget", "conversion_target", "roas_target", "end_date")
PLAN_OUTPUT = ["campaign_id", "campaign_name", "channel", "start_date", "end_date", "budget",
               "target_segment", "conversion_target", "roas_target", "last_revised_at"]


def _latest(field: str):
    order = F.struct(F.col("revised_at").alias("t"), F.col("source_file").alias("f"),
                     F.col(field).alias("v"))
    return F.max(F.when(F.col(field).isNotNull(), order)).alias(f"_rev_{field}")


def revision_state(revisions: DataFrame) -> DataFrame:
    """One row per campaign id: the latest setting of each field and the last revision time."""
    return revisions.groupBy("campaign_id").agg(
        *[_latest(f) for f in REVISED_FIELDS], F.max("revised_at").alias("last_revised_at"))


def merge_revision_states(*states: DataFrame) -> DataFrame:
    """Combine revision states of several batches (max per field)."""
    out = states[0]
    for s in states[1:]:
        out = out.unionByName(s)
    return out.groupBy("campaign_id").agg(
        *[F.max(f"_rev_{f}").alias(f"_rev_{f}") for f in REVISED_FIELDS],
        F.max("last_revised_at").alias("last_revised_at"))


def apply_revision_state(campaigns: DataFrame, state: DataFrame) -> DataFrame:
    """The plan rows with revised fields replaced and ``last_revised_at`` added.

    Every plan row is kept (a repeated plan row stays repeated); ids match
    exactly.  Texts are kept as they are.
    """
    base = campaigns.drop("last_revised_at") if "last_revised_at" in campaigns.columns else campaigns
    joined = base.join(state, "campaign_id", "left")
    return joined.select(
        "campaign_id", "campaign_name", "channel", "start_date",
        F.coalesce(F.col("_rev_end_date.v"), F.col("end_date")).alias("end_date"),
        F.coalesce(F.col("_rev_budget.v"), F.col("budget")).alias("budget"),
        "target_segment",
        F.coalesce(F.col("_rev_conversion_target.v"), F.col("conversion_target")).alias("conversion_target"),
        F.coalesce(F.col("_rev_roas_target.v"), F.col("roas_target")).alias("roas_target"),
        F.col("last_revised_at").cast("timestamp_ntz").alias("last_revised_at"))


def merge_plan_revisions(campaigns: DataFrame, revisions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(merged plan rows, revisions naming campaigns absent from the plan)."""
    plan_ids = campaigns.select("campaign_id").where(F.col("campaign_id").isNotNull()).distinct()
    known = revisions.join(plan_ids, "campaign_id", "left_semi")
    unknown = revisions.join(plan_ids, "campaign_id", "left_anti")
    return apply_revision_state(campaigns, revision_state(known)), unknown
