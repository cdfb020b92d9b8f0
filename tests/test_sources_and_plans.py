"""File round trips and the shape of the physical plans."""

from __future__ import annotations

import contextlib
import io

import pytest

from campaignlens.plans import analysis, reporting
from campaignlens.sources.tables import read_table


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [reporting.campaign_performance, reporting.kpi_by_channel,
                                 reporting.revenue_ranking, analysis.segment_funnel,
                                 analysis.transaction_drill_through, analysis.audience_overlap])
def test_plans_have_no_cartesian_product_or_python(spark, data_dir, job):
    text = plan_text(job(spark, f"{data_dir}/sf0.01"))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, bad


def test_flagship_scans_are_pruned(spark, data_dir):
    text = plan_text(reporting.campaign_performance(spark, f"{data_dir}/sf0.01"))
    assert "ReadSchema: struct<campaign_id:string,opened:boolean,clicked:boolean,converted:boolean>" in text
    assert "ReadSchema: struct<transaction_id:string,customer_id:string,campaign_id:string,net_amount:double>" in text
