"""Transaction exports merged batch by batch, with the changes that each batch makes.

Every batch writes one Parquet folder ``batch_id=<n>`` with what it found out, and
reads only the folders of earlier batches.  A batch that is run again after a
crash therefore replaces its own rows and changes nothing else.  For an id the
state is a maximum and a minimum over its exports, so neither the order of
arrival nor the split into batches matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.functions.dates import strip_text
from campaignlens.functions.money import money_units
from campaignlens.operators import cleaning as C
from campaignlens.schemas import CAMPAIGN_TRANSACTIONS
from campaignlens.session import materialize, read_if_written


def earlier_batches(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """What batches before ``batch_id`` wrote to ``path``; None if there was none yet."""
    found = read_if_written(spark, path)
    return None if found is None else found.where(F.col("batch_id") < batch_id).drop("batch_id")


def write_batch(rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write (or write again) the rows of one batch and read them back."""
    rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return rows.sparkSession.read.parquet(f"{path}/batch_id={batch_id}")


def merge_exports(rows: DataFrame, out: str, batch_id: int) -> DataFrame:
    """Version state of each id in ``rows`` after the batch (``hi``, ``lo``) and before it (``old_hi``, ``old_lo``)."""
    incoming = materialize(C.version_state(rows.select(*CAMPAIGN_TRANSACTIONS.fieldNames())), "incoming-exports")
    states = incoming.withColumn("old", F.lit(False))
    earlier = earlier_batches(rows.sparkSession, f"{out}/versions", batch_id)
    if earlier is not None:
        held = earlier.select(C.VERSION_KEY, "hi", "lo").join(incoming.select(C.VERSION_KEY), C.VERSION_KEY, "left_semi")
        states = states.unionByName(held.withColumn("old", F.lit(True)))
    merged = states.groupBy(C.VERSION_KEY).agg(
        F.max("hi").alias("hi"), F.min("lo").alias("lo"),
        F.max(F.when(F.col("old"), F.col("hi"))).alias("old_hi"), F.min(F.when(F.col("old"), F.col("lo"))).alias("old_lo"))
    return write_batch(merged, f"{out}/versions", batch_id)


def merged_exports(spark: SparkSession, out: str) -> DataFrame:
    """Version state of every id over all batches."""
    return C.merge_version_states(spark.read.parquet(f"{out}/versions").select(C.VERSION_KEY, "hi", "lo"))


def sales_changes(merged: DataFrame) -> DataFrame:
    """Sales that a batch adds (``sign`` 1) and those they replace (``sign`` -1).

    Ids whose latest exports contradict each other have no current sale.
    """
    def change(sign: int, hi: str, lo: str):
        current = F.col(f"{hi}.row").isNotNull() & F.col(f"{hi}.row").eqNullSafe(F.col(f"{lo}.row"))
        return F.struct(F.lit(sign).alias("sign"), F.when(current, F.col(f"{hi}.row")).alias("row"))
    both = F.array(change(1, "hi", "lo"), change(-1, "old_hi", "old_lo"))
    return merged.select(F.inline(F.filter(both, lambda c: c["row"].isNotNull()))).select("sign", "row.*")


def campaign_changes(changes: DataFrame) -> DataFrame:
    """What changed sales add to each campaign: sales, refunds, cents and known amounts."""
    refund = F.coalesce(F.lower(strip_text("status")) == "refunded", F.lit(False))
    return changes.groupBy("campaign_id").agg(
        F.sum("sign").alias("transactions"), F.sum(F.when(refund, F.col("sign")).otherwise(0)).alias("refunds"),
        F.coalesce(F.sum(F.col("sign") * money_units("net_amount")), F.lit(0)).alias("cents"),
        F.sum(F.when(F.col("net_amount").isNotNull(), F.col("sign")).otherwise(0)).alias("amounts"))


def buyer_changes(changes: DataFrame, out: str, batch_id: int) -> DataFrame:
    """Buyers that each campaign gains or loses through changed sales.

    The sales that support a (campaign, buyer) pair are counted over the batches.  A
    buyer is gained when the count leaves zero and lost when it returns to zero.
    """
    pair = ["campaign_id", "customer_id"]
    touched = write_batch(changes.where("customer_id is not null").groupBy(*pair).agg(F.sum("sign").alias("sales"))
                          .where("sales != 0"), f"{out}/pairs", batch_id)
    counts = touched.select(*pair, "sales", F.lit(0).cast("long").alias("before"))
    earlier = earlier_batches(changes.sparkSession, f"{out}/pairs", batch_id)
    if earlier is not None:
        counts = counts.union(earlier.join(touched.select(*pair), pair, "left_semi").select(
            *pair, F.lit(0).cast("long"), "sales"))
    sums = counts.groupBy(*pair).agg(F.sum("sales").alias("sales"), F.sum("before").alias("before"))
    gained = (F.col("before") + F.col("sales") > 0).cast("int") - (F.col("before") > 0).cast("int")
    return sums.groupBy("campaign_id").agg(F.sum(gained).alias("purchasing_customers"))


def campaign_totals(spark: SparkSession, out: str) -> DataFrame:
    """The changes of all batches added up per campaign."""
    changes = spark.read.parquet(f"{out}/changes").drop("batch_id")
    return changes.groupBy("campaign_id").agg(*[F.sum(c).alias(c) for c in changes.columns if c != "campaign_id"])
