"""Key checks on arriving exports against everything received before.

Each batch is reduced to its distinct key values.  A Bloom filter, a bitmap over
hashes of all values received so far, tells which of them may have been there
before; usually few.  Only these are looked up in the stored values, so the
history is scanned against a small list and not shuffled.  The filter never
misses a value, and the lookup is exact, so the result does not depend on it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlens.operators.quality import missing_references
from campaignlens.session import materialize
from campaignlens.streaming.exports import earlier_batches, write_batch

VALUE = ["check", "key", "key2"]
FILTER_BITS = 2**30


def counted_values(rows: DataFrame, check: str, key: str, key2: str | None = None) -> DataFrame:
    """Rows per distinct value of one or two key columns; NULL is a value."""
    return _values(rows.groupBy(*filter(None, (key, key2))).agg(F.count("*").alias("rows")), check, key, key2)


def _values(counted: DataFrame, check: str, key: str, key2: str | None = None) -> DataFrame:
    return counted.select(F.lit(check).alias("check"), F.col(key).alias("key"),
                          (F.col(key2) if key2 else F.lit(None).cast("string")).alias("key2"), "rows")


def transaction_keys(rows: DataFrame) -> DataFrame:
    return counted_values(rows, "transactions_id_unique", "transaction_id")


def event_keys(customers: DataFrame, campaigns: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Grain values of funnel rows, and ids that the customer master or the plan lacks."""
    def keys(rows: DataFrame) -> DataFrame:
        return (counted_values(rows, "events_grain_unique", "campaign_id", "customer_id")
                .union(_values(missing_references(rows, "customer_id", customers, "customer_id"),
                               "events_customer_known", "customer_id"))
                .union(_values(missing_references(rows, "campaign_id", campaigns, "campaign_id"),
                               "events_campaign_known", "campaign_id")))
    return keys


def _filter_slots() -> list[Column]:
    """Two places of a value in the filter, from 1."""
    text = [F.coalesce(c, F.lit("\x00")) for c in VALUE]
    return [F.pmod(F.xxhash64(F.lit(seed), *text), F.lit(FILTER_BITS)) + 1 for seed in (1, 2)]


def seen_before(values: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Values whose two places are both set in the filter: all that were received before, and a few others."""
    whole = bitmaps.groupBy("bucket").agg(F.bitmap_or_agg("bits").alias("bits"))
    places = values.select(*VALUE, F.explode(F.array(*_filter_slots())).alias("slot")).select(
        *VALUE, F.bitmap_bucket_number("slot").alias("bucket"), F.bitmap_bit_position("slot").alias("at"))
    byte = F.ascii(F.decode(F.substring("bits", (F.col("at") / 8).cast("int") + 1, F.lit(1)), "ISO-8859-1"))
    bit = F.floor(byte / F.pow(F.lit(2), F.col("at") % 8)) % 2
    return (places.join(whole, "bucket").where(bit == 1).groupBy(*VALUE).agg(F.count("*").alias("set"))
            .where(F.col("set") == 2).select(*VALUE))


def check_batch(values: DataFrame, out: str, batch_id: int) -> None:
    """Store a batch's counted values and write the violations that it causes or adds to."""
    spark = values.sparkSession
    new = write_batch(values, f"{out}/values", batch_id)
    bitmaps = earlier_batches(spark, f"{out}/filter", batch_id)
    write_batch(new.select(F.explode(F.array(*_filter_slots())).alias("slot"))
                .groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")), f"{out}/filter", batch_id)
    known = new
    if bitmaps is not None:
        hits = materialize(seen_before(new, bitmaps), "seen-before")
        same = [F.col(f"v.{c}").eqNullSafe(F.col(f"h.{c}")) for c in VALUE]
        stored = earlier_batches(spark, f"{out}/values", batch_id)
        known = new.union(stored.alias("v").join(hits.alias("h"), same, "left_semi").select(*VALUE, "rows"))
    violated = F.col("check").endswith("_known") | (F.col("rows") > 1)
    write_batch(known.groupBy(*VALUE).agg(F.sum("rows").alias("rows")).where(violated), f"{out}/violations", batch_id)
