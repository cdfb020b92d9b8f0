"""Loading and cleaning jobs: ingest, standardise, quarantine, upsert, revisions, export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.functions.dates import invalid_date_text
from campaignlens.operators import cleaning as C
from campaignlens.operators import revisions as R
from campaignlens.operators.quality import input_violations, require_no_violations
from campaignlens.plans.reporting import publish_report, typed_inputs
from campaignlens.schemas import CAMPAIGN_EVENTS, REPORT_INPUTS, TABLES
from campaignlens.session import materialize, work_dir
from campaignlens.sources.files import read_csv, read_jsonl, save_table, write_jsonl, write_parquet
from campaignlens.sources.tables import read_table, read_tables
from campaignlens.sources.workbooks import read_workbooks
from campaignlens.streaming import exports

# Date text columns of the report inputs.
DATE_COLUMNS = {"campaigns": ("start_date", "end_date"),
                "campaign_transactions": ("transaction_date",)}


def ingest_raw_tables(spark: SparkSession, data_dir: str, tables_dir: str | None = None,
                      database: str | None = None) -> DataFrame:
    """Read the four inputs with declared schemas, type dates, save named tables.

    Returns table_name, rows saved and dates_nulled (non-NULL date texts
    that became NULL).  Counts come from one aggregate over each raw table,
    which reads only the date columns.
    """
    raw = read_tables(spark, data_dir, *REPORT_INPUTS)
    prefix = f"{database}." if database else ""
    location = tables_dir or work_dir(spark, "tables", fresh=True)
    for name, df in typed_inputs(raw).items():
        save_table(df, prefix + name, f"{location}/{name}")
    parts = []
    for name in REPORT_INPUTS:
        cols = DATE_COLUMNS.get(name, ())
        nulled = sum((F.count_if(invalid_date_text(c)) for c in cols), F.lit(0)) if cols else F.lit(0)
        parts.append(spark.table(prefix + name).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"), "rows")
                     .join(raw[name].agg(nulled.cast("long").alias("dates_nulled"))
                           .withColumn("table_name", F.lit(name)), "table_name"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def standardize_customers(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean customer master; ids whose rows conflict are quarantined."""
    out = output_dir or work_dir(spark, "standardize_customers", fresh=True)
    clean, conflicts = C.standardize_customers(read_table(spark, data_dir, "customers"))
    write_parquet(conflicts, f"{out}/quarantine")
    write_parquet(clean, f"{out}/customers")
    return spark.read.parquet(f"{out}/customers")


def standardize_campaigns(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean campaign plan: trimmed, canonical names, typed dates, repeats collapsed."""
    out = output_dir or work_dir(spark, "standardize_campaigns", fresh=True)
    write_parquet(C.standardize_campaigns(read_table(spark, data_dir, "campaigns")), f"{out}/campaigns")
    return spark.read.parquet(f"{out}/campaigns")


def gate_funnel_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel flags made consistent (converted implies clicked implies opened)."""
    return C.gate_funnel_stages(read_table(spark, data_dir, "campaign_events"))


def quarantine_transactions(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every transaction row with the first failed check as ``reason``.

    One pass writes the rows partitioned by outcome: ``outcome=clean`` is the
    clean table and ``outcome=quarantine`` the quarantine table.
    """
    out = output_dir or work_dir(spark, "quarantine_transactions", fresh=True)
    t = read_tables(spark, data_dir, "campaign_transactions", "campaigns", "customers")
    checked = C.transaction_reasons(t["campaign_transactions"], t["campaigns"], t["customers"])
    outcome = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    write_parquet(checked.withColumn("outcome", outcome), f"{out}/checked", partition_by=["outcome"])
    return spark.read.parquet(f"{out}/checked").drop("outcome")


def upsert_transactions(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge the transaction export into a table keyed by transaction id.

    The export is one batch of ``streaming.exports``, which also merges further
    batches.  Ids whose latest exports differ are written to ``quarantine``.
    """
    out = output_dir or work_dir(spark, "upsert_transactions", fresh=True)
    exports.merge_exports(read_table(spark, data_dir, "campaign_transactions"), out, batch_id=0)
    current, conflicts = C.current_versions(exports.merged_exports(spark, out))
    write_parquet(conflicts.select("transaction_id"), f"{out}/quarantine")
    return current


def merge_plan_revisions(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply planning-workbook revisions to the plan and replace the plan table.

    Revisions of campaigns absent from the plan are written to quarantine.
    """
    out = output_dir or work_dir(spark, "merge_plan_revisions", fresh=True)
    t = read_tables(spark, data_dir, "campaigns", "plan_revisions")
    merged, unknown = R.merge_plan_revisions(t["campaigns"], t["plan_revisions"])
    write_parquet(unknown, f"{out}/quarantine")
    write_parquet(merged, f"{out}/plan")
    return spark.read.parquet(f"{out}/plan")


def export_funnel_jsonl(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write funnel rows as JSON lines (NULLs written out) and read them back."""
    out = f"{output_dir or work_dir(spark, 'export_funnel_jsonl', fresh=True)}/campaign_events"
    write_jsonl(read_table(spark, data_dir, "campaign_events"), out)
    return read_jsonl(spark, out, CAMPAIGN_EVENTS)


def clean_report_inputs(tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Cleaned report inputs that pass validation, and the removed rows.

    Customers and campaigns keep one row per id when its rows are equal and
    drop ids whose rows differ.  Funnel rows lose NULL or unknown ids, then
    keep one row per equal (campaign, customer) pair and drop differing
    pairs.  Transactions keep the latest export per id and drop conflicting
    ids.  Removed rows come back as (table_name, row) with the row as JSON.
    """
    removed = []

    def quarantine(name: str, rows: DataFrame) -> None:
        removed.append(rows.select(F.lit(name).alias("table_name"),
                                   F.to_json(F.struct(*rows.columns)).alias("row")))

    cust, cust_conf = C.collapse_by_key(tables["customers"], ["customer_id"], materialize=True)
    quarantine("customers", C.rows_of_keys(tables["customers"], cust_conf, ["customer_id"]))
    camp, camp_conf = C.collapse_by_key(tables["campaigns"], ["campaign_id"], materialize=True)
    quarantine("campaigns", C.rows_of_keys(tables["campaigns"], camp_conf, ["campaign_id"]))

    ev = tables["campaign_events"]
    cust_ids = cust.select(F.col("customer_id").alias("_cust"), F.lit(True).alias("_cust_ok"))
    camp_ids = camp.select(F.col("campaign_id").alias("_camp"), F.lit(True).alias("_camp_ok"))
    flagged = (ev.join(cust_ids, ev["customer_id"] == cust_ids["_cust"], "left")
                 .join(camp_ids, F.col("campaign_id") == camp_ids["_camp"], "left"))
    # Written once, since the clean rows and two kinds of removed rows are read from it.
    known = (F.col("_cust_ok").isNotNull() & F.col("_camp_ok").isNotNull()).alias("_known")
    flagged = materialize(flagged.select(*ev.columns, known), "known-events")
    ok = F.col("_known")
    quarantine("campaign_events", flagged.where(~ok).select(*ev.columns))
    known_ok = flagged.where(ok).select(*ev.columns)
    ev_keep, ev_conf = C.collapse_by_key(known_ok, ["campaign_id", "customer_id"], materialize=True)
    quarantine("campaign_events", C.rows_of_keys(known_ok, ev_conf, ["campaign_id", "customer_id"]))

    tx = tables["campaign_transactions"]
    state = materialize(C.version_state(tx), "versions")
    tx_keep, _ = C.current_versions(state)
    tx_keep = tx_keep.select(*tx.columns)
    verdict = state.select("transaction_id", F.col("hi.row").alias("_cur"),
                           F.col("hi.row").eqNullSafe(F.col("lo.row")).alias("_single"))
    judged = tx.join(verdict, "transaction_id")
    superseded = ~F.col("_single") | ~F.struct(*tx.columns).eqNullSafe(F.col("_cur"))
    quarantine("campaign_transactions", judged.where(superseded).select(*tx.columns))

    cleaned = {"customers": cust.select(*tables["customers"].columns),
               "campaigns": camp.select(*tables["campaigns"].columns),
               "campaign_events": ev_keep.select(*ev.columns),
               "campaign_transactions": tx_keep}
    out = removed[0]
    for r in removed[1:]:
        out = out.unionByName(r)
    return cleaned, out


def quarantine_and_report(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                          tables_dir: str | None = None, database: str | None = None) -> DataFrame:
    """Clean the four inputs just enough to pass validation, then run the report.

    Removed rows go to ``<output>/quarantine`` with their table name; the
    cleaned inputs are materialised once, saved as named tables, and the
    curated report is exported from them.
    """
    out = output_dir or work_dir(spark, "quarantine_and_report", fresh=True)
    return clean_and_report(spark, read_tables(spark, data_dir, *REPORT_INPUTS), out, tables_dir, database)


def clean_and_report(spark: SparkSession, tables: dict[str, DataFrame], output_dir: str,
                     tables_dir: str | None = None, database: str | None = None) -> DataFrame:
    """The curated report over what is left of the four inputs after cleaning.

    Writes ``quarantine``, ``cleaned`` and ``report`` under ``output_dir``.
    """
    cleaned, removed = clean_report_inputs(tables)
    write_parquet(removed, f"{output_dir}/quarantine")
    for name, df in cleaned.items():
        write_parquet(df, f"{output_dir}/cleaned/{name}")
    staged = {n: spark.read.parquet(f"{output_dir}/cleaned/{n}") for n in cleaned}
    require_no_violations(input_violations(staged["customers"], staged["campaigns"],
                                           staged["campaign_events"], staged["campaign_transactions"]))
    return publish_report(spark, staged, f"{output_dir}/report", tables_dir or f"{output_dir}/tables", database)


# The reader for each input of the report; the folders have the inputs' names.
RAW_FILES = {"customers": read_csv, "campaigns": read_workbooks, "campaign_events": read_jsonl,
             "campaign_transactions": read_csv}


def report_from_raw_files(spark: SparkSession, files_dir: str, output_dir: str | None = None,
                          tables_dir: str | None = None, database: str | None = None) -> DataFrame:
    """The cleaned report from the files a project starts with.

    ``files_dir`` holds one folder per input: ``customers`` and
    ``campaign_transactions`` as CSV, ``campaign_events`` as JSON lines and
    ``campaigns`` as ``.xlsx`` workbooks, each in any number of files.  Every file is
    read once and in full against its declared schema; a missing column, an
    unreadable line or a value of another type stops the job before it reports.
    """
    out = output_dir or work_dir(spark, "report_from_raw_files", fresh=True)
    tables = {}
    for name, read in RAW_FILES.items():
        rows = read(spark, f"{files_dir}/{name}", TABLES[name]).select(*TABLES[name].fieldNames())
        write_parquet(rows, f"{out}/read/{name}")
        tables[name] = spark.read.parquet(f"{out}/read/{name}")
    return clean_and_report(spark, tables, out, tables_dir, database)
