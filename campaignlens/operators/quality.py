"""Data-quality checks that return the violating keys instead of a bare pass/fail.

Every check is a distributed aggregate or anti-join; only the violation rows
(usually few) ever leave the executors.  Ids compare exactly: case and
spaces count.  For uniqueness NULL counts as one value; a NULL reference
never matches a parent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.functions.dates import invalid_date_text, iso_date
from campaignlens.operators.grouping import dealt_by


class ValidationFailed(RuntimeError):
    """Raised by a gate when checks found violations.

    ``failed_checks`` names the checks; ``violations`` is the (cached)
    DataFrame of violation rows.
    """

    def __init__(self, failed_checks: Sequence[str], violations: DataFrame | None = None):
        self.failed_checks = list(failed_checks)
        self.violations = violations
        super().__init__("input validation failed: " + ", ".join(self.failed_checks))


def repeated_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Key values (NULL is one value) held by two or more rows, with ``rows``."""
    return (dealt_by(df.select(*keys), *keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
              .where(F.col("rows") > 1))


def missing_references(child: DataFrame, child_key: str, parent: DataFrame,
                       parent_key: str, extra_aggs: Sequence = ()) -> DataFrame:
    """Distinct child key values with no equal parent value, with ``rows``.

    The child is reduced to its distinct keys first (partial aggregation), and
    only the distinct parent keys take part in the anti-join, so repeated
    parent rows do not matter and neither side is collected.  NULL child
    values never match and are reported.
    """
    counted = child.groupBy(child_key).agg(F.count(F.lit(1)).alias("rows"), *extra_aggs)
    parents = parent.select(F.col(parent_key).alias(child_key)).where(F.col(child_key).isNotNull()).distinct()
    return counted.join(parents, child_key, "left_anti")


def check_unique_key(tables: Mapping[str, DataFrame], keys: Mapping[str, str]) -> DataFrame:
    """table_name, key_value, rows for every id held by two or more rows of its table."""
    parts = [repeated_keys(tables[t], k).select(
                 F.lit(t).alias("table_name"), F.col(k).alias("key_value"), "rows")
             for t, k in keys.items()]
    return _union(parts)


def check_grain(events: DataFrame, keys: Sequence[str] = ("campaign_id", "customer_id")) -> DataFrame:
    """Funnel (campaign, customer) pairs that occur in two or more rows."""
    return repeated_keys(events, *keys).select(*keys, "rows")


def check_foreign_key(events: DataFrame, customers: DataFrame, campaigns: DataFrame) -> DataFrame:
    """check, key_value, rows for funnel ids missing from the master or the plan."""
    return _union([
        missing_references(events, "customer_id", customers, "customer_id")
            .select(F.lit("customer").alias("check"), F.col("customer_id").alias("key_value"), "rows"),
        missing_references(events, "campaign_id", campaigns, "campaign_id")
            .select(F.lit("campaign").alias("check"), F.col("campaign_id").alias("key_value"), "rows"),
    ])


def check_transaction_keys(transactions: DataFrame, customers: DataFrame,
                           campaigns: DataFrame) -> DataFrame:
    """Transaction ids missing from the master or plan, with rows and net amount.

    Such sales silently drop out of the campaign report, so this shows how
    much revenue is at stake.
    """
    net = [F.coalesce(F.sum(F.round(F.col("net_amount") * 100).cast("long")), F.lit(0)).alias("units")]
    def shape(df: DataFrame, key: str, check: str) -> DataFrame:
        return df.select(F.lit(check).alias("check"), F.col(key).alias("key_value"), "rows",
                         (F.col("units") / 100.0).alias("net_amount"))
    return _union([
        shape(missing_references(transactions, "customer_id", customers, "customer_id", net),
              "customer_id", "customer"),
        shape(missing_references(transactions, "campaign_id", campaigns, "campaign_id", net),
              "campaign_id", "campaign"),
    ])


def check_many_to_one(lookups: Mapping[str, tuple[DataFrame, str]], orders: DataFrame) -> DataFrame:
    """Keys repeated on a lookup side, and whether any order uses them.

    ``lookups`` maps a table name to (table, key column).  ``used`` is true
    when some order carries exactly that key in the same column; a NULL key
    is never used.
    """
    parts = []
    for name, (dim, key) in lookups.items():
        used = orders.select(F.col(key).alias("key_value")).where(F.col("key_value").isNotNull()) \
                     .distinct().withColumn("used", F.lit(True))
        rep = repeated_keys(dim, key).select(F.lit(name).alias("table_name"),
                                             F.col(key).alias("key_value"), "rows")
        parts.append(rep.join(used, "key_value", "left")
                        .select("table_name", "key_value", "rows",
                                F.coalesce("used", F.lit(False)).alias("used")))
    return _union(parts)


def check_funnel_order(events: DataFrame) -> DataFrame:
    """Per campaign: rows with stages missing or out of order (a row may count in several)."""
    opened, clicked, converted = F.col("opened"), F.col("clicked"), F.col("converted")
    return events.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.coalesce(F.col("sent"), F.lit(False))).alias("not_sent"),
        F.count_if(clicked & ~F.coalesce(opened, F.lit(False))).alias("click_without_open"),
        F.count_if(converted & ~F.coalesce(clicked, F.lit(False))).alias("conversion_without_click"),
        F.count_if(opened.isNull() | clicked.isNull() | converted.isNull()).alias("null_flags"),
    )


def check_campaign_plan(campaigns: DataFrame) -> DataFrame:
    """Per plan row: six true/false flags for values that cannot be used as entered."""
    start, end = iso_date("start_date"), iso_date("end_date")
    target = F.col("conversion_target")
    return campaigns.select(
        "campaign_id",
        start.isNull().alias("bad_start_date"),
        end.isNull().alias("bad_end_date"),
        F.coalesce(end < start, F.lit(False)).alias("end_before_start"),
        F.coalesce(F.col("budget") == 0, F.lit(True)).alias("missing_budget"),
        F.coalesce((target < 0) | (target > 1), F.lit(True)).alias("target_out_of_range"),
        F.col("roas_target").isNull().alias("roas_target_missing"),
    )


def invalid_plan_dates(campaigns: DataFrame) -> DataFrame:
    """Plan rows whose non-NULL start or end date text is not a valid date."""
    return campaigns.where(invalid_date_text("start_date") | invalid_date_text("end_date"))


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """table_name, rows for each table (repeats included)."""
    return _union([df.agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"), "rows")
                   for name, df in tables.items()])


def duplicate_row_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """rows, distinct_rows and repeated_rows per table.

    Rows are grouped on all columns (NULLs equal, doubles by value), which is
    a hash aggregate with partial aggregation, then counted.
    """
    parts = []
    for name, df in tables.items():
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(per_row.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
                                 F.count(F.lit(1)).alias("distinct_rows"))
                     .select(F.lit(name).alias("table_name"), "rows", "distinct_rows",
                             (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows")))
    return _union(parts)


# Names of the six input checks the reporting job requires to pass.
INPUT_CHECKS = ("customers_id_unique", "campaigns_id_unique", "transactions_id_unique",
                "events_grain_unique", "events_customer_known", "events_campaign_known")


def input_violations(customers: DataFrame, campaigns: DataFrame, events: DataFrame,
                     transactions: DataFrame) -> DataFrame:
    """check, key, key2, rows: every violation of the six input checks."""
    def keyed(df: DataFrame, check: str, key: str, key2: str | None = None) -> DataFrame:
        return df.select(F.lit(check).alias("check"), F.col(key).cast("string").alias("key"),
                         (F.col(key2) if key2 else F.lit(None)).cast("string").alias("key2"), "rows")
    return _union([
        keyed(repeated_keys(customers, "customer_id"), "customers_id_unique", "customer_id"),
        keyed(repeated_keys(campaigns, "campaign_id"), "campaigns_id_unique", "campaign_id"),
        keyed(repeated_keys(transactions, "transaction_id"), "transactions_id_unique", "transaction_id"),
        keyed(repeated_keys(events, "campaign_id", "customer_id"), "events_grain_unique",
              "campaign_id", "customer_id"),
        keyed(missing_references(events, "customer_id", customers, "customer_id"),
              "events_customer_known", "customer_id"),
        keyed(missing_references(events, "campaign_id", campaigns, "campaign_id"),
              "events_campaign_known", "campaign_id"),
    ])


def require_no_violations(violations: DataFrame, check_column: str = "check") -> None:
    """Gate: raise ``ValidationFailed`` naming the failed checks, if any.

    One action computes the (small) set of failed check names; the violation
    rows themselves stay distributed and are attached to the error.
    """
    failed = [r[0] for r in violations.select(check_column).distinct().orderBy(check_column).collect()]
    if failed:
        raise ValidationFailed(failed, violations)


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
