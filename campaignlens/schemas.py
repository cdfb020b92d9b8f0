"""Declared schemas of the input tables.

Every field is nullable; keys are enforced by the quality checks, not by the
schema.  Dates arrive as text and are typed by ``functions.dates``.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I, B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CUSTOMERS = _struct(
    ("customer_id", S), ("customer_segment", S), ("loyalty_member", B))

CAMPAIGNS = _struct(
    ("campaign_id", S), ("campaign_name", S), ("channel", S),
    ("start_date", S), ("end_date", S), ("budget", L),
    ("target_segment", S), ("conversion_target", D), ("roas_target", D))

CAMPAIGN_EVENTS = _struct(
    ("customer_id", S), ("campaign_id", S), ("sent", B),
    ("opened", B), ("clicked", B), ("converted", B))

CAMPAIGN_TOUCHES = _struct(
    ("customer_id", S), ("campaign_id", S), ("touched_at", TS))

CAMPAIGN_TRANSACTIONS = _struct(
    ("transaction_id", S), ("customer_id", S), ("campaign_id", S),
    ("transaction_date", S), ("gross_amount", D), ("discount_amount", D),
    ("status", S), ("net_amount", D), ("exported_at", TS))

CONVERSION_ORDERS = _struct(
    ("order_ref", S), ("customer_id", S), ("campaign_id", S),
    ("gross_amount", D), ("status", S), ("day_lag", I))

PLAN_REVISIONS = _struct(
    ("campaign_id", S), ("revised_at", TS), ("budget", L),
    ("conversion_target", D), ("roas_target", D), ("end_date", S),
    ("source_file", S))

CHANNEL_RATES = _struct(
    ("channel", S), ("expected_open_rate", D), ("expected_click_rate", D),
    ("expected_conversion_rate", D))

TABLES: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "campaigns": CAMPAIGNS,
    "campaign_events": CAMPAIGN_EVENTS,
    "campaign_touches": CAMPAIGN_TOUCHES,
    "campaign_transactions": CAMPAIGN_TRANSACTIONS,
    "conversion_orders": CONVERSION_ORDERS,
    "plan_revisions": PLAN_REVISIONS,
    "channel_rates": CHANNEL_RATES,
}

# The four tables the reporting job reads.
REPORT_INPUTS = ("customers", "campaigns", "campaign_events", "campaign_transactions")
