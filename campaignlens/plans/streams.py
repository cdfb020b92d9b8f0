"""Streaming jobs over a data folder.

Each job streams one table of ``data_dir`` through its Structured Streaming
query until all available input is processed and returns the result table.
State and progress live under ``output_dir`` (default: a fresh folder under
the session's shared checkpoint directory); running a job again with the
same ``output_dir`` resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campaignlens.session import work_dir
from campaignlens.sources.tables import read_table, table_path
from campaignlens.streaming import jobs


def _out(spark: SparkSession, name: str, output_dir: str | None) -> str:
    return output_dir or work_dir(spark, name, fresh=True)


def _stream(spark: SparkSession, data_dir: str, table: str, max_files: int | None) -> DataFrame:
    return jobs.read_stream(spark, table_path(data_dir, table), table, max_files)


def streaming_funnel_counts(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-campaign funnel counts over streamed funnel rows."""
    return jobs.funnel_counts(_stream(spark, data_dir, "campaign_events", max_files_per_trigger),
                              _out(spark, "streaming_funnel_counts", output_dir))


def streaming_daily_revenue(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily sales totals over the export stream; late rows update their day."""
    return jobs.daily_revenue(_stream(spark, data_dir, "campaign_transactions", max_files_per_trigger),
                              _out(spark, "streaming_daily_revenue", output_dir))


def streaming_late_arrivals(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Per export day: rows arriving more than a week after their sale."""
    return jobs.late_arrivals(_stream(spark, data_dir, "campaign_transactions", max_files_per_trigger),
                              _out(spark, "streaming_late_arrivals", output_dir))


def streaming_transaction_quarantine(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Streamed exports routed to clean and quarantine tables with a reason."""
    return jobs.transaction_quarantine(
        _stream(spark, data_dir, "campaign_transactions", max_files_per_trigger),
        read_table(spark, data_dir, "campaigns"), read_table(spark, data_dir, "customers"),
        _out(spark, "streaming_transaction_quarantine", output_dir))


def streaming_campaign_revenue(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-campaign revenue over exports where corrections replace earlier versions."""
    return jobs.campaign_revenue(_stream(spark, data_dir, "campaign_transactions", max_files_per_trigger),
                                 _out(spark, "streaming_campaign_revenue", output_dir))


def streaming_plan_revisions(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """The campaign plan kept current as revisions stream in."""
    return jobs.plan_revisions(_stream(spark, data_dir, "plan_revisions", max_files_per_trigger),
                               read_table(spark, data_dir, "campaigns"),
                               _out(spark, "streaming_plan_revisions", output_dir))


def campaign_revenue_incremental(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-campaign sales measures kept current over export batches."""
    return jobs.revenue_incremental(_stream(spark, data_dir, "campaign_transactions", max_files_per_trigger),
                                    _out(spark, "campaign_revenue_incremental", output_dir))


def streaming_campaign_performance(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The campaign report over streamed funnel rows, sales exports and plan revisions."""
    streams = [_stream(spark, data_dir, t, max_files_per_trigger)
               for t in ("campaign_events", "campaign_transactions", "plan_revisions")]
    return jobs.campaign_report(*streams, read_table(spark, data_dir, "campaigns"),
                                _out(spark, "streaming_campaign_performance", output_dir))


def streaming_key_checks(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Key violations of arriving sales and funnel exports, counted over all that was received."""
    streams = [_stream(spark, data_dir, t, max_files_per_trigger) for t in ("campaign_transactions", "campaign_events")]
    return jobs.key_violations(*streams, read_table(spark, data_dir, "customers"), read_table(spark, data_dir, "campaigns"),
                               _out(spark, "streaming_key_checks", output_dir))
