"""Campaign report jobs: the performance view, the curated export and the
dashboard queries built on it (KPI cards, rankings, targets, funnel, slices).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campaignlens.operators import performance as perf_ops
from campaignlens.operators import quality, reports
from campaignlens.functions.dates import iso_date
from campaignlens.schemas import REPORT_INPUTS
from campaignlens.session import work_dir
from campaignlens.sources.files import create_view, save_table, write_csv, write_parquet
from campaignlens.sources.tables import read_table, read_tables


def _performance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, "campaigns", "campaign_events", "campaign_transactions")
    return perf_ops.campaign_performance(t["campaigns"], t["campaign_events"], t["campaign_transactions"])


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """One unrounded row per plan row: plan columns, 8 measures, 6 ratios."""
    return _performance(spark, data_dir)


def curated_report(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                   tables_dir: str | None = None, database: str | None = None) -> DataFrame:
    """The whole reporting job.

    1. read the four inputs with declared schemas and type dates leniently;
    2. run the six input checks and stop, before any write, on a violation;
    3. save the typed inputs as named tables, replacing earlier ones;
    4. publish the unrounded report as the view ``campaign_performance``;
    5. rank by unrounded revenue, round, and write one headered CSV and a
       Parquet copy, both replacing earlier output.

    Returns the rounded report read back from the Parquet output.
    """
    t = read_tables(spark, data_dir, *REPORT_INPUTS)
    quality.require_no_violations(quality.input_violations(
        t["customers"], t["campaigns"], t["campaign_events"], t["campaign_transactions"]))
    return publish_report(spark, t, output_dir or work_dir(spark, "curated_report", fresh=True),
                          tables_dir or work_dir(spark, "tables", fresh=True), database)


def typed_inputs(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four report inputs with plan and sale dates typed leniently."""
    out = dict(tables)
    out["campaigns"] = tables["campaigns"].withColumns(
        {"start_date": iso_date("start_date"), "end_date": iso_date("end_date")})
    out["campaign_transactions"] = tables["campaign_transactions"].withColumn(
        "transaction_date", iso_date("transaction_date"))
    return out


def publish_report(spark: SparkSession, tables: dict[str, DataFrame], output_dir: str,
                   tables_dir: str, database: str | None = None) -> DataFrame:
    """Save inputs as tables, publish the view and export the rounded report.

    The inputs become catalog tables stored under ``tables_dir`` (replacing
    earlier versions), and the report is computed from those saved tables.
    """
    prefix = f"{database}." if database else ""
    for name, df in typed_inputs(tables).items():
        save_table(df, prefix + name, f"{tables_dir}/{name}")
    saved = {n: spark.table(prefix + n) for n in tables}
    perf = perf_ops.campaign_performance(saved["campaigns"], saved["campaign_events"],
                                         saved["campaign_transactions"], plan_typed=True)
    create_view(perf, "campaign_performance")
    rows = perf_ops.curated_rows(perf)
    # The report is campaign-grain (one row per plan row), so it is written
    # once as Parquet and the CSV is produced from that small copy.
    write_parquet(rows, f"{output_dir}/parquet")
    report = spark.read.parquet(f"{output_dir}/parquet")
    write_csv(report.orderBy("position"), f"{output_dir}/csv", single_file=True)
    return report


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Executive KPI cards over all campaigns; ratios from the totals."""
    t = read_tables(spark, data_dir, "campaigns", "campaign_events", "campaign_transactions")
    perf = perf_ops.campaign_performance(t["campaigns"], t["campaign_events"], t["campaign_transactions"])
    return reports.kpi_cards(perf, t["campaign_transactions"])


def kpi_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI cards per channel, each from its own totals."""
    t = read_tables(spark, data_dir, "campaigns", "campaign_events", "campaign_transactions")
    perf = perf_ops.campaign_performance(t["campaigns"], t["campaign_events"], t["campaign_transactions"])
    return reports.kpi_cards(perf, t["campaign_transactions"], by="channel")


def kpi_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI cards per campaign target segment, each from its own totals."""
    t = read_tables(spark, data_dir, "campaigns", "campaign_events", "campaign_transactions")
    perf = perf_ops.campaign_performance(t["campaigns"], t["campaign_events"], t["campaign_transactions"])
    return reports.kpi_cards(perf, t["campaign_transactions"], by="target_segment")


def slice_report(spark: SparkSession, data_dir: str,
                 channels: tuple[str, ...] = ("Email", "SMS"),
                 segments: tuple[str, ...] = ("Active", "High Value")) -> DataFrame:
    """KPI cards for the campaigns of the chosen channels and target segments."""
    t = read_tables(spark, data_dir, "campaigns", "campaign_events", "campaign_transactions")
    perf = perf_ops.campaign_performance(t["campaigns"], t["campaign_events"], t["campaign_transactions"])
    kept = reports.slice_rows(perf, channels=channels, segments=segments)
    return reports.kpi_cards(kept, t["campaign_transactions"])


def sliced_dashboard(spark: SparkSession, data_dir: str, channels: tuple[str, ...] = ("Email", "SMS"),
                     segments: tuple[str, ...] = ("Active", "High Value"), output_dir: str | None = None) -> DataFrame:
    """The whole dashboard page for the chosen channels and target segments.

    Returns the campaign table; writes the slice's KPI cards to ``kpi_cards`` and its
    funnel to ``funnel`` under ``output_dir``.
    """
    out = output_dir or work_dir(spark, "sliced_dashboard", fresh=True)
    write_parquet(reports.slice_rows(_performance(spark, data_dir), channels=channels, segments=segments), f"{out}/campaigns")
    kept = spark.read.parquet(f"{out}/campaigns")
    write_parquet(reports.kpi_cards(kept, read_table(spark, data_dir, "campaign_transactions")), f"{out}/kpi_cards")
    write_parquet(reports.funnel_progression(kept), f"{out}/funnel")
    return reports.sliced_campaigns(kept)


def revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All campaigns ranked by net revenue, highest first."""
    return reports.revenue_ranking(_performance(spark, data_dir))


def top_roas_campaigns(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k campaigns with the highest ROAS, ties at the cut kept."""
    return reports.top_by_metric(_performance(spark, data_dir), "roas", k,
                                 ["campaign_id", "rank", "roas", "budget", "net_revenue"])


def roas_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROAS gap to target and whether the target is met."""
    return reports.roas_vs_target(_performance(spark, data_dir))


def target_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion and ROAS variance against targets, with met flags."""
    return reports.target_performance(_performance(spark, data_dir))


def funnel_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sent, opened, clicked, converted over all campaigns with step rates."""
    t = read_tables(spark, data_dir, "campaigns", "campaign_events")
    funnel = perf_ops.campaign_funnel(t["campaign_events"])
    perf = t["campaigns"].select("campaign_id").join(funnel, "campaign_id", "left") \
                         .fillna(0, subset=perf_ops.FUNNEL_COUNTS)
    return reports.funnel_progression(perf)


def channel_rate_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed funnel rates per channel against the channel rate card."""
    t = read_tables(spark, data_dir, "campaigns", "campaign_events")
    rates = read_table(spark, data_dir, "channel_rates")
    funnel = perf_ops.campaign_funnel(t["campaign_events"])
    perf = t["campaigns"].select("campaign_id", "channel").join(funnel, "campaign_id", "left") \
                         .fillna(0, subset=perf_ops.FUNNEL_COUNTS)
    return reports.channel_rate_variance(perf, rates)

