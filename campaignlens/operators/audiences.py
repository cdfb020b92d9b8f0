"""Audience selection: up to ``cap`` customers of a campaign's target segment.

Pairing every campaign with every customer of its segment would emit
campaigns x customers rows.  Instead:

1. Each campaign's eligible set is defined by the set of its target segment
   values (a campaign id repeated in the plan may carry several).  Distinct
   segment sets are few; customers are expanded only to the sets that
   contain their segment.
2. Within each segment set, eligible customers are numbered 0..n-1 in a
   seeded hash order (a range-partitioned global numbering, see
   ``sequence.sequence_numbers``), so no per-set window lands in one task.
3. For each campaign, ``min(cap, n)`` distinct positions are drawn uniformly
   without replacement from a generator seeded by (seed, campaign id).  This
   is a per-campaign helper over the plan (at most ``cap`` values each),
   run with ``mapInPandas`` over batches of plan rows.
4. Positions are equi-joined back to the numbered customers.

The result depends only on the seed and the tables, not on partitioning or
row order.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.operators.grouping import dealt_by
from campaignlens.operators.sequence import sequence_numbers
from campaignlens.session import materialize

# The functions run on executors inside mapInPandas; shipping this module's
# code with them means executors need no copy of the package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

AUDIENCE_CAP = 120
AUDIENCE_SEED = 42


def _draw_positions(cap: int):
    def draw(batches):
        for pdf in batches:
            yield _draw_batch(pdf, cap)
    return draw


def _draw_batch(pdf: pd.DataFrame, cap: int) -> pd.DataFrame:
    out = []
    for row in pdf.itertuples(index=False):
        k = min(cap, int(row.eligible))
        if k <= 0:
            continue
        rng = np.random.default_rng(int(row.draw_seed) & 0xFFFFFFFFFFFFFFFF)
        picks = rng.choice(int(row.eligible), size=k, replace=False)
        out.append(pd.DataFrame({"campaign_id": row.campaign_id, "set_id": row.set_id,
                                 "position": picks.astype("int64")}))
    if not out:
        return pd.DataFrame({"campaign_id": pd.Series(dtype="object"),
                             "set_id": pd.Series(dtype="object"),
                             "position": pd.Series(dtype="int64")})
    return pd.concat(out, ignore_index=True)


def numbered_customers(customers: DataFrame, campaigns: DataFrame, seed: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(targets, positions, sizes): who can be drawn, numbered per set of target segments.

    ``targets`` has the ``set_id`` of each campaign, ``positions`` the place of each
    eligible customer within a set, from 0, and ``sizes`` how many each set has.
    """
    targets = (campaigns.where(F.col("campaign_id").isNotNull() & F.col("target_segment").isNotNull())
               .groupBy("campaign_id")
               .agg(F.array_sort(F.collect_set("target_segment")).alias("segments")))
    targets = targets.withColumn("set_id", F.to_json("segments"))
    # Distinct segment sets and the segments each contains: plan-sized.
    set_members = targets.select("set_id", F.explode("segments").alias("customer_segment")).distinct()
    eligible = (customers.where(F.col("customer_id").isNotNull())
                .select("customer_id", "customer_segment")
                .join(set_members, "customer_segment")
                .select("set_id", "customer_id").distinct()
                .withColumn("_h", F.xxhash64(F.lit(seed), "customer_id")))
    numbered = sequence_numbers(eligible, ["set_id", "_h", "customer_id"], name="_n")
    starts = numbered.groupBy("set_id").agg(F.min("_n").alias("_first"), F.count(F.lit(1)).alias("eligible"))
    positioned = numbered.join(starts, "set_id").select(
        "set_id", "customer_id", (F.col("_n") - F.col("_first")).alias("position"))
    return targets.select("campaign_id", "set_id"), positioned, starts.select("set_id", "eligible")


def drawn_positions(sets: DataFrame, cap: int, seed: int) -> DataFrame:
    """``min(cap, eligible)`` distinct positions for each campaign of ``campaign_id``, ``set_id``, ``eligible``."""
    return sets.select("campaign_id", "set_id", "eligible", F.xxhash64(F.lit(seed), "campaign_id").alias("draw_seed")) \
               .mapInPandas(_draw_positions(cap), schema="campaign_id string, set_id string, position long")


def build_audiences(customers: DataFrame, campaigns: DataFrame, cap: int = AUDIENCE_CAP,
                    seed: int = AUDIENCE_SEED) -> DataFrame:
    """campaign_id, customer_id, sent=true for each drawn audience member."""
    targets, positioned, sizes = numbered_customers(customers, campaigns, seed)
    draws = drawn_positions(targets.join(sizes, "set_id"), cap, seed)
    return (draws.join(positioned, ["set_id", "position"])
                 .select("campaign_id", "customer_id", F.lit(True).alias("sent")))


def second_wave_audiences(customers: DataFrame, campaigns: DataFrame, events: DataFrame, cap: int = AUDIENCE_CAP,
                          seed: int = AUDIENCE_SEED) -> DataFrame:
    """``campaign_id``, ``customer_id`` and ``wave``: 1 for earlier recipients, 2 for up to ``cap`` new customers.

    New customers are drawn uniformly from a campaign's eligible customers minus
    its recipients.  The draw picks ranks among those left over; a rank becomes a
    position by stepping over the recipients before it.  The recipient at position p
    with i recipients before it lies before every rank from p - i on, so counting
    these values per campaign is enough, and customers are never paired with
    campaigns.
    """
    plan = campaigns.select("campaign_id").where("campaign_id is not null").distinct()
    reached = materialize(dealt_by(events.select("campaign_id", "customer_id"), "campaign_id", "customer_id")
                          .where("customer_id is not null").distinct()
                          .join(plan, "campaign_id", "left_semi"), "recipients")
    targets, positioned, sizes = numbered_customers(customers, campaigns, seed)
    positioned = materialize(positioned, "positions")
    # Written first: ordering reads its input twice, once to find the ranges, and would repeat these joins.
    places = materialize(reached.join(targets, "campaign_id").join(positioned, ["set_id", "customer_id"])
                         .select("campaign_id", "position"), "places")
    taken = sequence_numbers(places, ["campaign_id", "position"], name="_n")
    starts = taken.groupBy("campaign_id").agg(F.min("_n").alias("_first"), F.count("*").alias("taken"))
    left = targets.join(sizes, "set_id").join(starts, "campaign_id", "left").select(
        "campaign_id", "set_id", (F.col("eligible") - F.coalesce("taken", F.lit(0))).alias("eligible"))
    # At most ``cap`` ranks per campaign.
    ranks = materialize(drawn_positions(left, cap, seed).groupBy("campaign_id", "set_id").agg(
        F.array_sort(F.collect_list("position")).alias("ranks")), "ranks")
    passed = (taken.join(starts, "campaign_id").join(ranks, "campaign_id")
              .select("campaign_id", (F.col("position") - F.col("_n") + F.col("_first")).alias("from_rank"), "ranks")
              .select("campaign_id", F.size(F.filter("ranks", lambda r: r < F.col("from_rank"))).alias("at"))
              .groupBy("campaign_id", "at").count().groupBy("campaign_id")
              .agg(F.collect_list(F.struct("at", "count")).alias("passed")))
    before = F.aggregate(F.filter(F.coalesce("passed", F.array()), lambda p: p["at"] <= F.col("at")),
                         F.lit(0).cast("long"), lambda total, p: total + p["count"])
    drawn = (ranks.join(passed, "campaign_id", "left").select("*", F.posexplode("ranks").alias("at", "rank"))
             .select("campaign_id", "set_id", (F.col("rank") + before).alias("position"))
             .join(positioned, ["set_id", "position"]))
    return union_audiences(reached.select("campaign_id", "customer_id", F.lit(1).alias("wave")),
                           drawn.select("campaign_id", "customer_id", F.lit(2).alias("wave")))


def union_audiences(*audiences: DataFrame) -> DataFrame:
    """Stack send lists built in separate batches, by column name, keeping repeats."""
    out = audiences[0]
    for a in audiences[1:]:
        out = out.unionByName(a)
    return out
