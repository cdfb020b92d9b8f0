"""The transaction store survives failed reads and orders exports by wall-clock time."""

from __future__ import annotations

from datetime import datetime

import pytest

from campaignlens.operators import cleaning as C
from campaignlens.session import read_if_written


def test_only_a_missing_path_counts_as_empty(spark, out_dir):
    assert read_if_written(spark, f"{out_dir}/nothing") is None
    with open(f"{out_dir}/broken.parquet", "w") as file:
        file.write("not a table")
    with pytest.raises(Exception, match="broken"):
        read_if_written(spark, f"{out_dir}/broken.parquet")


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_exports_inside_a_clock_change_keep_their_order(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.createDataFrame(
            [("TRX-1", datetime(2026, 3, 29, 2, 30), 1.0), ("TRX-1", datetime(2026, 3, 29, 3, 15), 2.0)],
            "transaction_id string, exported_at timestamp_ntz, net_amount double")
        current, conflicts = C.current_versions(C.version_state(rows))
        assert [r["net_amount"] for r in current.collect()] == [2.0]
        assert conflicts.count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
