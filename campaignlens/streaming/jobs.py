"""Streaming jobs over funnel rows, transaction exports and plan revisions.

A job is built from a streaming DataFrame and an output folder:

* ``<out>/checkpoint``  Spark's offsets, commits and operator state;
* ``<out>/result``      the current result table (replaced after each batch,
  or appended per batch id for row-routing jobs).

``run`` drives a query until all available input is processed
(``availableNow``); calling it again later picks up only new input.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.functions.dates import iso_date
from campaignlens.functions.money import money_units
from campaignlens.operators import cleaning as C
from campaignlens.operators import revisions as R
from campaignlens.operators.performance import campaign_funnel, report_rows, typed_plan
from campaignlens.schemas import TABLES
from campaignlens.session import read_if_written
from campaignlens.streaming import exports, key_checks


def read_stream(spark: SparkSession, path: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one input table with its declared schema.

    A table stored as a folder of part files is streamed as that folder; a
    table stored as a single file is streamed from its parent folder with a
    file-name filter, since file streams watch folders.
    """
    reader = spark.readStream.schema(TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.schema(TABLES[table]).parquet(path).inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith("/" + path.rstrip("/").rsplit("/", 1)[-1])
    if single:
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def run(stream: DataFrame, out: str, sink: Callable[[DataFrame, int], None],
        mode: str = "update", name: str | None = None) -> None:
    """Process all available input through ``sink`` and stop."""
    writer = (stream.writeStream.outputMode(mode)
              .option("checkpointLocation", f"{out}/checkpoint")
              .foreachBatch(sink)
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    writer.start().awaitTermination()


def replace_result(out: str) -> Callable[[DataFrame, int], None]:
    """Sink for complete-mode aggregates: replace the result table each batch."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/result")
    return sink


def _result(spark: SparkSession, out: str, schema: str) -> DataFrame:
    found = read_if_written(spark, f"{out}/result")
    return spark.createDataFrame([], schema) if found is None else found


# --- funnel counts -------------------------------------------------------------------

FUNNEL_SCHEMA = ("campaign_id string, customers_sent long, customers_opened long, "
                 "customers_clicked long, customers_converted long")


def funnel_counts(events: DataFrame, out: str) -> DataFrame:
    """Per-campaign funnel counts kept in streaming state."""
    run(campaign_funnel(events), out, replace_result(out), mode="complete")
    return _result(events.sparkSession, out, FUNNEL_SCHEMA)


# --- daily revenue and late arrivals --------------------------------------------------

DAILY_SCHEMA = "sale_date date, rows long, net_revenue double"


def daily_revenue(transactions: DataFrame, out: str) -> DataFrame:
    """Rows and net revenue per sale day; late rows update their own day.

    No watermark: every dated row counts however late it arrives.  State is
    one row per sale day, bounded by the calendar, not by the data.
    """
    agg = (transactions.withColumn("sale_date", iso_date("transaction_date"))
           .where(F.col("sale_date").isNotNull())
           .groupBy("sale_date").agg(F.count(F.lit(1)).alias("rows"),
                                     F.coalesce(F.sum(money_units("net_amount")), F.lit(0)).alias("_units")))
    run(agg, out, replace_result(out), mode="complete")
    res = _result(transactions.sparkSession, out, "sale_date date, rows long, _units long")
    return res.select("sale_date", "rows", (F.col("_units") / 100.0).alias("net_revenue"))


LATE_AFTER_DAYS = 7


def late_arrivals(transactions: DataFrame, out: str, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per export day: rows, rows exported over a week after their sale, undated rows, max delay."""
    delay = F.datediff(F.to_date("exported_at"), iso_date("transaction_date"))
    agg = (transactions.withColumn("export_day", F.to_date("exported_at")).withColumn("_delay", delay)
           .groupBy("export_day").agg(
               F.count(F.lit(1)).alias("rows"),
               F.count_if(F.col("_delay") > late_after_days).alias("late_rows"),
               F.count_if(F.col("_delay").isNull()).alias("undated_rows"),
               F.max("_delay").cast("int").alias("max_delay_days")))
    run(agg, out, replace_result(out), mode="complete")
    return _result(transactions.sparkSession, out,
                   "export_day date, rows long, late_rows long, undated_rows long, max_delay_days int")


# --- routing rows to clean and quarantine tables -------------------------------------------

def transaction_quarantine(transactions: DataFrame, campaigns: DataFrame, customers: DataFrame,
                           out: str) -> DataFrame:
    """Route each exported row to the clean or quarantine table with its reason.

    Campaigns and customers are static lookups (stream-static left joins).
    Each batch is written under its own ``batch_id`` partition with
    overwrite, so a replayed batch replaces its own rows: every row lands
    exactly once.
    """
    checked = C.transaction_reasons(transactions, campaigns, customers)

    def sink(batch: DataFrame, batch_id: int) -> None:
        routed = batch.withColumn("outcome", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
        for outcome in ("clean", "quarantine"):
            (routed.where(F.col("outcome") == outcome).drop("outcome")
                   .write.mode("overwrite").parquet(f"{out}/{outcome}/batch_id={batch_id}"))

    run(checked, out, sink, mode="append")
    spark = transactions.sparkSession
    parts = []
    for outcome in ("clean", "quarantine"):
        found = read_if_written(spark, f"{out}/{outcome}")
        if found is not None:
            parts.append(found.drop("batch_id"))
    if not parts:
        return spark.createDataFrame([], checked.schema)
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


# --- revenue over versioned exports -----------------------------------------------------

REVENUE_SCHEMA = "campaign_id string, transactions long, refunds long, cents long, amounts long"


def campaign_revenue(transactions: DataFrame, out: str) -> DataFrame:
    """Per-campaign revenue where a newer export replaces a transaction's contribution.

    Each batch finds the versions it replaces, takes their amounts back and adds
    the new ones; totals are sums of these changes.  An export older than the
    version held changes nothing.
    """
    spark = transactions.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        changes = exports.sales_changes(exports.merge_exports(batch, out, batch_id))
        exports.write_batch(exports.campaign_changes(changes), f"{out}/changes", batch_id)
        exports.campaign_totals(spark, out).where("transactions > 0").write.mode("overwrite").parquet(f"{out}/result")

    run(transactions, out, sink, mode="append")
    res = _result(spark, out, REVENUE_SCHEMA)
    return res.select("campaign_id", "transactions", "refunds", (F.col("cents") / 100.0).alias("net_revenue"))


# --- the whole report --------------------------------------------------------------------

def campaign_report(events: DataFrame, transactions: DataFrame, revisions: DataFrame, campaigns: DataFrame,
                    out: str) -> DataFrame:
    """The campaign report kept current while funnel rows, sales exports and plan revisions arrive.

    Funnel counts and the latest revisions are streaming aggregates.  Sales change
    through their corrections: a replaced version takes its amounts back, and a
    campaign loses a buyer when no current sale supports it any more.  After every
    batch of any of the three the report table is written anew from these
    campaign-sized results.
    """
    spark = events.sparkSession

    def refresh() -> None:
        found = {part: read_if_written(spark, f"{out}/{part}/result") for part in ("funnel", "sales", "plan")}
        funnel = found["funnel"] or spark.createDataFrame([], FUNNEL_SCHEMA)
        sales = found["sales"] or spark.createDataFrame([], f"{REVENUE_SCHEMA}, purchasing_customers long")
        revised = found["plan"] or R.revision_state(revisions.sparkSession.createDataFrame([], revisions.schema))
        revenue = sales.select("campaign_id", "transactions", "purchasing_customers", (F.col("cents") / 100.0).alias(
            "net_revenue"), F.try_divide(F.col("cents").cast("double"), F.col("amounts") * 100.0).alias("average_order_value"))
        plan = typed_plan(R.apply_revision_state(campaigns, revised))
        report_rows(plan, funnel, revenue).write.mode("overwrite").parquet(f"{out}/report")

    def keep(part: str) -> Callable[[DataFrame, int], None]:
        def sink(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(f"{out}/{part}/result")
            refresh()
        return sink

    def sell(batch: DataFrame, batch_id: int) -> None:
        folder = f"{out}/sales"
        changes = exports.sales_changes(exports.merge_exports(batch, folder, batch_id))
        buyers = exports.buyer_changes(changes, folder, batch_id)
        exports.write_batch(exports.campaign_changes(changes).join(buyers, "campaign_id", "left").fillna(0),
                            f"{folder}/changes", batch_id)
        keep("sales")(exports.campaign_totals(spark, folder), batch_id)

    refresh()
    run(campaign_funnel(events), f"{out}/funnel", keep("funnel"), mode="complete")
    run(transactions, f"{out}/sales", sell, mode="append")
    run(R.revision_state(revisions), f"{out}/plan", keep("plan"), mode="complete")
    return spark.read.parquet(f"{out}/report")


# --- keys of arriving exports -------------------------------------------------------------

def key_violations(transactions: DataFrame, events: DataFrame, customers: DataFrame, campaigns: DataFrame,
                   out: str) -> DataFrame:
    """check, key, key2, rows: key violations among all rows received, reported as each batch arrives."""
    spark = transactions.sparkSession
    parts = []
    for name, stream, keys in (("transactions", transactions, key_checks.transaction_keys),
                               ("events", events, key_checks.event_keys(customers, campaigns))):
        folder = f"{out}/{name}"
        run(stream, folder, lambda batch, batch_id: key_checks.check_batch(keys(batch), folder, batch_id), mode="append")
        found = read_if_written(spark, f"{folder}/violations")
        if found is not None:
            # Later batches repeat a value with its count so far.
            parts.append(found.groupBy(*key_checks.VALUE).agg(F.max("rows").alias("rows")))
    empty = spark.createDataFrame([], "check string, key string, key2 string, rows long")
    return reduce(DataFrame.union, parts, empty)


# --- plan revisions ----------------------------------------------------------------

def plan_revisions(revisions: DataFrame, campaigns: DataFrame, out: str) -> DataFrame:
    """Keep the campaign plan current as revisions stream in.

    The revision state (latest setting of every field per campaign) is a
    streaming aggregate, so an older revision arriving late cannot override
    a newer one.  Each batch replaces the plan table with the starting plan
    plus the current state; revisions of unknown campaigns are appended to
    quarantine per batch id.
    """
    spark = revisions.sparkSession
    plan_ids = campaigns.select("campaign_id").where(F.col("campaign_id").isNotNull()).distinct()
    known = revisions.join(plan_ids, "campaign_id", "left_semi")
    unknown = revisions.join(plan_ids, "campaign_id", "left_anti")

    def sink(state: DataFrame, batch_id: int) -> None:
        R.apply_revision_state(campaigns, state).write.mode("overwrite").parquet(f"{out}/result")

    def quarantine(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")

    run(unknown, f"{out}/unknown", quarantine, mode="append")
    run(R.revision_state(known), out, sink, mode="complete")
    found = read_if_written(spark, f"{out}/result")
    if found is None:  # no revision arrived: the plan as it started
        return R.apply_revision_state(campaigns, R.revision_state(revisions.sparkSession.createDataFrame(
            [], revisions.schema)))
    return found


# --- incremental campaign revenue (all rows count) ------------------------------------------

INCREMENTAL_SCHEMA = ("campaign_id string, transactions long, purchasing_customers long, "
                      "_units long, _amounts long")


def revenue_incremental(transactions: DataFrame, out: str) -> DataFrame:
    """Per-campaign sales measures kept current over export batches.

    Sums and counts are additive per batch.  Distinct transactions and
    buyers are counted against the (campaign, id) pairs seen in earlier
    batches, which are stored per batch id; a replayed batch reads only the
    pairs of batches before it and rewrites its own outputs, so nothing is
    counted twice.
    """
    spark = transactions.sparkSession
    pairs = {"transactions": "transaction_id", "purchasing_customers": "customer_id"}

    def seen(kind: str, before: int) -> DataFrame | None:
        df = read_if_written(spark, f"{out}/seen/{kind}")
        return None if df is None else df.where(F.col("batch_id") < before).drop("batch_id")

    def previous_totals(before: int) -> DataFrame:
        v = read_if_written(spark, f"{out}/versions")
        if v is None:  # first batch
            return spark.createDataFrame([], INCREMENTAL_SCHEMA)
        last = v.where(F.col("batch_id") < before).agg(F.max("batch_id")).first()[0]
        if last is None:
            return spark.createDataFrame([], INCREMENTAL_SCHEMA)
        return v.where(F.col("batch_id") == last).drop("batch_id")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.where(F.col("campaign_id").isNotNull())
        news = {}
        for kind, col in pairs.items():
            fresh = batch.select("campaign_id", col).where(F.col(col).isNotNull()).distinct()
            old = seen(kind, batch_id)
            if old is not None:
                fresh = fresh.join(old, ["campaign_id", col], "left_anti")
            fresh.write.mode("overwrite").parquet(f"{out}/seen/{kind}/batch_id={batch_id}")
            news[kind] = spark.read.parquet(f"{out}/seen/{kind}/batch_id={batch_id}") \
                              .groupBy("campaign_id").agg(F.count(F.lit(1)).alias(kind))
        sums = batch.groupBy("campaign_id").agg(
            F.coalesce(F.sum(money_units("net_amount")), F.lit(0)).alias("_units"),
            F.count("net_amount").alias("_amounts"))
        delta = (sums.join(news["transactions"], "campaign_id", "full")
                     .join(news["purchasing_customers"], "campaign_id", "full"))
        delta = delta.select("campaign_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                                              ("transactions", "purchasing_customers", "_units", "_amounts")])
        totals = previous_totals(batch_id).unionByName(delta).groupBy("campaign_id").agg(
            *[F.sum(c).alias(c) for c in ("transactions", "purchasing_customers", "_units", "_amounts")])
        totals.write.mode("overwrite").parquet(f"{out}/versions/batch_id={batch_id}")

    run(transactions, out, sink, mode="append")
    v = read_if_written(spark, f"{out}/versions")
    if v is None:  # nothing arrived yet
        res = spark.createDataFrame([], INCREMENTAL_SCHEMA)
    else:
        last = v.agg(F.max("batch_id")).first()[0]
        res = v.where(F.col("batch_id") == last).drop("batch_id")
    return res.select("campaign_id", "transactions", "purchasing_customers",
                      (F.col("_units") / 100.0).alias("net_revenue"),
                      F.try_divide(F.col("_units").cast("double"), F.col("_amounts") * 100.0)
                      .alias("average_order_value"))
