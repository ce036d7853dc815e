"""Plan shape: jobs stay inside the JVM, and filters reach the scans."""

import pytest

from rowcompare import data_dir
from tillroll.operators.cleaning import clean_purchases
from tillroll.plans import categories, cleaning, customers, periods, profiling, report, sampling, traces

JOBS = [
    (periods, "monthly_sales"), (periods, "daily_sales"), (periods, "sales_growth"),
    (periods, "category_growth"), (customers, "customer_summary"), (customers, "customer_segments"),
    (customers, "top_customers"), (customers, "single_purchase_flag"),
    (customers, "customer_yearly_cohorts"), (categories, "category_gender_pivot"),
    (categories, "category_reach_with_others"), (categories, "box_stats"),
    (categories, "age_histogram"), (profiling, "describe_columns"), (profiling, "missing_profile"),
    (sampling, "stratified_sample"), (traces, "trace_bounds"), (traces, "trace_heart_rate_stats"),
    (cleaning, "cleaning_audit"),
]
PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", JOBS, ids=[j[1] for j in JOBS])
def test_no_python_in_plan(spark, module, name):
    plan = _plan(getattr(module, name)(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_cleaning_filters_reach_the_scan(spark):
    plan = _plan(periods.monthly_sales(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(price), GreaterThanOrEqual(price,0)" in plan
    assert "source_file" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_top_customers_is_a_top_k(spark):
    plan = _plan(customers.top_customers(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan
    assert "Exchange rangepartitioning" not in plan


def test_report_results_scan_only_the_reduced_tables(spark, tmp_path):
    clean = clean_purchases(spark.read.parquet(f"{data_dir('sf0.001')}/purchases.parquet"))
    inputs = report.report_inputs(clean)
    assert sum(_plan(df).count("Location:") for df in inputs.values()) == 3
    for name, df in report.report_results(report.stored_inputs(inputs, str(tmp_path / "inputs"))).items():
        assert "purchases.parquet" not in _plan(df), name
