"""Physical plans: pushed-down window, no Python evaluation, no Cartesian products or nested loops."""

from __future__ import annotations

import contextlib
import io

from campaignkit import jobs
from campaignkit.plans import report
from campaignkit.sources.tables import Inputs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_report_plan_is_built_in_and_pushes_the_window(spark, data_dir):
    df = report.campaign_report(Inputs.load(spark, f"{data_dir}/sf0.01"), jobs.STANDARD_RUN)
    plan = _plan(df)
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
                   "FlatMapGroupsInPandas"):
        assert banned not in plan
    facts = jobs.order_facts(spark, f"{data_dir}/sf0.01")
    text = _plan(facts)
    assert "GreaterThanOrEqual(create_timestamp" in text and "LessThanOrEqual(create_timestamp" in text


def test_report_invariants(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    full = jobs.campaign_report(spark, root)
    sold_only = jobs.campaign_report_sold_only(spark, root)
    assert sold_only.exceptAll(full).count() == 0
    assert full.where("lowest_offer_incl_cfs > avg_offer_incl_cfs + 1e-9").count() == 0
    gaps = jobs.segment_reconciliation(spark, root)
    assert gaps.where("abs(gap) > 1e-9 * greatest(abs(total_order), 1)").count() == 0
    official = jobs.campaign_report_official_managed(spark, root)
    assert official.exceptAll(full.where("is_os_or_ms = 1")).count() == 0
