"""Properties of the physical plans: JVM-only work, pushed filters, pruned columns."""

import os
import re

import pytest

from starmart import jobs
from starmart.operators import approx, measures, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def wh(spark, data_dir):
    return jobs.loaded(spark, os.path.join(data_dir, "sf0.001"))[0]


REPORT_FNS = [fn for fn, _ in reports.REPORTS.values()] + [
    measures.revenue_kpis, measures.retention_curve, approx.approx_monthly_customers,
    approx.approx_state_category_orders]


@pytest.mark.parametrize("fn", REPORT_FNS, ids=lambda f: f.__name__)
def test_reports_stay_in_the_jvm_and_avoid_cartesian_joins(wh, fn):
    plan = _plan(fn(wh))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned


def test_year_filters_reach_the_scan(wh):
    plan = _plan(reports.category_quarter_pivot(wh))
    assert "PushedFilters: [IsNotNull(order_date_key)" in plan or "order_date_key" in plan.split("PushedFilters")[1]


def test_monthly_revenue_reads_only_needed_fact_columns(wh):
    plan = _plan(reports.monthly_revenue(wh))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line and "order_date_key" in line]
    assert scans
    schema = scans[0].split("ReadSchema: ")[1]
    for unused in ("freight_value", "customer_key", "seller_key", "estimated_delivery_date_key"):
        assert unused not in schema


def test_load_plans_have_no_python_evaluation(spark, wh):
    from starmart.operators import facts
    from starmart.plans.pipeline import current_fact, staged
    context = facts.order_context(staged(wh, "orders"), staged(wh, "customers"), wh.table("dim_customer"),
                                  staged(wh, "payments"), wh.table("dim_payment_type"))
    lines = facts.prepare_lines(staged(wh, "order_items"), context, wh.table("dim_product"),
                                wh.table("dim_seller"), current_fact(wh), wh.table("dim_date").select("date_key"))
    plan = _plan(lines)
    assert "EvalPython" not in plan and "CartesianProduct" not in plan


def test_year_filters_prune_month_folders(wh):
    plan = _plan(reports.weekday_orders_pivot(wh))
    assert "PartitionFilters: [" in plan and "order_month" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_lines_are_shuffled_by_order_alone(spark, wh):
    from starmart.operators import facts
    from starmart.plans.pipeline import current_fact, staged
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        context = facts.order_context(staged(wh, "orders"), staged(wh, "customers"), wh.table("dim_customer"),
                                      staged(wh, "payments"), wh.table("dim_payment_type"))
        plan = _plan(facts.with_grain_lines(facts.prepare_lines(
            staged(wh, "order_items"), context, wh.table("dim_product"), wh.table("dim_seller"), current_fact(wh),
            wh.table("dim_date").select("date_key"))))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert any(k.startswith("order_id#") for k in keys) and not any("order_item_id#" in k for k in keys)
