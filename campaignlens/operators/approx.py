"""Approximate aggregates for very large fact tables.

* distinct counts use HyperLogLog sketches, whose per-group buffer is at
  most a few kilobytes however many rows a group has, and which are all but
  exact for small groups;
* quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``),
  which returns actual input values with a bounded rank error;
* heavy buyers come from the Misra-Gries frequent-items summary
  (``DataFrame.stat.freqItems``), which cannot miss an item above its
  support and yields at most 1/support candidates; only those candidates are
  then counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.operators.lookups import attach_attributes

DISTINCT_LOG_K = 14        # 2^14 registers a sketch: a relative standard error of about 0.65 %
QUANTILE_ACCURACY = 1000   # rank error at most 1/accuracy of the group's rows


def approx_distinct_by(df: DataFrame, group: str, value: str, name: str = "estimate") -> DataFrame:
    """Estimated distinct non-NULL ``value`` per ``group``, in one pass whatever a group's size."""
    sketch = F.hll_sketch_agg(value, F.lit(DISTINCT_LOG_K))
    return df.groupBy(group).agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias(name))


def approx_distinct_purchasers(transactions: DataFrame) -> DataFrame:
    """campaign_id, buyers_estimate: distinct buyers per attributed campaign."""
    return approx_distinct_by(transactions, "campaign_id", "customer_id", name="buyers_estimate")


def approx_reach_by_channel(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """channel, reach_estimate: distinct recipients per channel (NULL channel included)."""
    enriched = attach_attributes(events.select("campaign_id", "customer_id"), campaigns,
                                 "campaign_id", ["channel"])
    return approx_distinct_by(enriched, "channel", "customer_id", name="reach_estimate")


def approx_order_value_quantiles(transactions: DataFrame,
                                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """campaign_id, amounts, p50, p90 of signed net amounts per campaign."""
    q = F.percentile_approx("net_amount", [0.5, 0.9], accuracy)
    return (transactions.where(F.col("net_amount").isNotNull())
            .groupBy("campaign_id").agg(F.count(F.lit(1)).alias("amounts"), q.alias("_q"))
            .select("campaign_id", "amounts", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


HEAVY_SUPPORT = 0.0025   # no buyer below this share may be reported
HEAVY_REPORT = 0.00375   # report threshold, between the two bounds


def approx_heavy_buyers(transactions: DataFrame, support: float = HEAVY_SUPPORT,
                        report_at: float = HEAVY_REPORT) -> DataFrame:
    """customer_id, share_estimate for buyers with an outsized share of rows.

    Candidates come from a frequent-items summary (no buyer above
    ``support`` can be missed; at most 1/support candidates), so the list
    reaching the driver is bounded.  Only the candidates are counted, over a
    semi-join with that bounded list.
    """
    buyers = transactions.select("customer_id").where(F.col("customer_id").isNotNull())
    candidates = buyers.stat.freqItems(["customer_id"], support).first()[0] or []
    spark = transactions.sparkSession
    cand = spark.createDataFrame([(c,) for c in candidates], "customer_id string")
    total = buyers.count()
    counts = buyers.join(F.broadcast(cand), "customer_id", "left_semi") \
                   .groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    return (counts.select("customer_id", F.try_divide(F.col("_n").cast("double"), F.lit(float(total)))
                          .alias("share_estimate"))
                  .where(F.col("share_estimate") >= report_at))
