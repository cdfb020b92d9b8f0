"""Cleaning: canonical names, collapsed repeats, quarantines and versioned upserts.

Collapsing rows per key uses one aggregate per key (min and max of the whole
row as a struct): a key is clean when both agree.  That needs a single
shuffle with partial aggregation, so a key holding a large share of the rows
is reduced on the map side instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlens.functions.dates import iso_date, strip_text
from campaignlens.functions.names import CHANNELS, SEGMENTS, canonical
from campaignlens.session import materialize as stage


def _row(df: DataFrame, exclude: Sequence[str] = ()) -> Column:
    return F.struct(*[F.col(c) for c in df.columns if c not in exclude])


def collapse_by_key(df: DataFrame, keys: Sequence[str],
                    materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split into (one row per key whose rows are all equal, conflicting keys).

    Equal repeats collapse to one row; keys whose rows differ in any column
    are returned separately (one row per key, with ``rows``) so their rows
    can be quarantined.  NULLs compare equal.  With ``materialize`` the
    per-key reduction is written once, so both results reuse it.
    """
    keys = list(keys)
    # Rows of a key differ only in the other columns, so only those are compared and moved.
    others = [c for c in df.columns if c not in keys]
    row = _row(df, exclude=keys) if others else _row(df)
    agg = df.groupBy(*keys).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"),
                                F.count(F.lit(1)).alias("rows"))
    if materialize:
        agg = stage(agg, "collapse")
    same = F.col("_lo").eqNullSafe(F.col("_hi"))
    kept = agg.where(same).select(*[F.col(f"_lo.{c}").alias(c) if c in others else F.col(c) for c in df.columns])
    conflicts = agg.where(~same).select(*keys, "rows")
    return kept, conflicts


def rows_of_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key (null-safe) appears in ``keys_df``."""
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(keys_df[k])
        cond = c if cond is None else cond & c
    return df.join(keys_df.select(*keys), cond, "left_semi")


def standardize_customers(customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Canonical segments, one row per id; returns (clean, conflicting rows)."""
    std = customers.withColumn("customer_segment", canonical("customer_segment", SEGMENTS))
    kept, conflicts = collapse_by_key(std, ["customer_id"])
    return kept.select(*customers.columns), rows_of_keys(std, conflicts, ["customer_id"])


def standardize_campaigns(campaigns: DataFrame) -> DataFrame:
    """Trimmed names, canonical channel and segment, typed dates, equal rows once.

    Rows sharing an id that still differ are all kept.
    """
    return campaigns.select(
        "campaign_id",
        strip_text("campaign_name").alias("campaign_name"),
        canonical("channel", CHANNELS).alias("channel"),
        iso_date("start_date").alias("start_date"),
        iso_date("end_date").alias("end_date"),
        "budget",
        canonical("target_segment", SEGMENTS).alias("target_segment"),
        "conversion_target", "roas_target",
    ).dropDuplicates()


def gate_funnel_stages(events: DataFrame) -> DataFrame:
    """Consistent flags: opened, then clicked only after opened, converted only after clicked.

    NULL flags count as not reached; ``sent`` is kept and does not gate.
    """
    opened = F.coalesce(F.col("opened"), F.lit(False))
    clicked = opened & F.coalesce(F.col("clicked"), F.lit(False))
    converted = clicked & F.coalesce(F.col("converted"), F.lit(False))
    return events.select("customer_id", "campaign_id", "sent",
                         opened.alias("opened"), clicked.alias("clicked"),
                         converted.alias("converted"))


# Transaction statuses that are accepted (trimmed, compared case-insensitively).
VALID_STATUSES = ("completed", "refunded")


def transaction_reasons(transactions: DataFrame, campaigns: DataFrame,
                        customers: DataFrame) -> DataFrame:
    """Every transaction row with ``reason``: the first failed check, NULL if clean.

    Checks in order: bad_date, bad_status, missing_amount, unknown_campaign,
    unknown_customer.  The id checks are left joins against the
    distinct parent ids, so repeated parent rows never multiply rows.  The ids are
    written first, which lets Spark split a buyer with very many rows.
    """
    camp_ids = stage(campaigns.select(F.col("campaign_id").alias("_camp")).where("_camp is not null").distinct(), "ids")
    cust_ids = stage(customers.select(F.col("customer_id").alias("_cust")).where("_cust is not null").distinct(), "ids")
    joined = (transactions
              .join(camp_ids, transactions["campaign_id"] == camp_ids["_camp"], "left")
              .join(cust_ids, F.col("customer_id") == cust_ids["_cust"], "left"))
    status = F.lower(strip_text("status"))
    reason = (F.when(iso_date("transaction_date").isNull(), F.lit("bad_date"))
               .when(status.isNull() | ~status.isin(*VALID_STATUSES), F.lit("bad_status"))
               .when(F.col("gross_amount").isNull() | F.col("net_amount").isNull(), F.lit("missing_amount"))
               .when(F.col("_camp").isNull(), F.lit("unknown_campaign"))
               .when(F.col("_cust").isNull(), F.lit("unknown_customer")))
    return joined.select(*transactions.columns, reason.alias("reason"))


# --- versioned rows: latest export per id --------------------------------------

VERSION_KEY = "transaction_id"
VERSION_TIME = "exported_at"


def version_state(rows: DataFrame, key: str | list[str] = VERSION_KEY, time_col: str = VERSION_TIME) -> DataFrame:
    """Reduce rows to one state row per id (or key columns): the latest time and the extreme rows at it.

    ``hi`` is the greatest (time, row) and ``lo`` the least (-time, row), so
    ``hi.row`` and ``lo.row`` are the greatest and least rows among those with
    the latest time.  Both are max/min aggregates, hence commutative and
    associative: states of any batches merge into the same result, whatever
    their order, and re-merging a batch changes nothing.
    """
    row = _row(rows)
    # An interval keeps wall-clock order in every session time zone; a cast to an instant does not.
    neg_time = F.expr("timestamp_ntz'1970-01-01 00:00:00'").cast(rows.schema[time_col].dataType) - F.col(time_col)
    return rows.groupBy(key).agg(
        F.max(F.struct(F.col(time_col).alias("t"), row.alias("row"))).alias("hi"),
        F.min(F.struct(neg_time.alias("t"), row.alias("row"))).alias("lo"))


def merge_version_states(*states: DataFrame, key: str = VERSION_KEY) -> DataFrame:
    """Merge state rows (from ``version_state``) of several batches."""
    out = states[0]
    for s in states[1:]:
        out = out.unionByName(s)
    return out.groupBy(key).agg(F.max("hi").alias("hi"), F.min("lo").alias("lo"))


def current_versions(state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(current rows, conflicting state rows) from a version state.

    An id is current when exactly one distinct row holds its latest time; it
    conflicts when differing rows share that time.
    """
    same = F.col("hi.row").eqNullSafe(F.col("lo.row"))
    return state.where(same).select("hi.row.*"), state.where(~same)
