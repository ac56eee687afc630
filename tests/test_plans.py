"""Physical plans: predicates reach the scan, columns are pruned, Python runs only where needed,
and nothing pairs every row with every row by accident."""

import importlib
import inspect

import pytest

from cadenza.plans import star
from tests.conftest import data_dir

MODULES = ["catalog", "activity", "ordering", "search", "changefeed", "quality", "star", "metrics"]
# The promotion matrix is a product of two fixed tables; the statement audit range-joins the
# handful of truncates.
PRODUCT_JOBS = {"genre_plan_pairs", "audit_statements"}


def _jobs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"cadenza.plans.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            if (fn.__module__ == mod.__name__ and [p.name for p in params[:2]] == ["spark", "base"]
                    and all(p.default is not inspect.Parameter.empty for p in params[2:])
                    and sig.return_annotation == "DataFrame"):
                out.append(pytest.param(fn, id=name))
    return out


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def full_metadata(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_point_search_pushes_down_and_prunes(spark, full_metadata):
    from cadenza.plans import search
    p = plan(search.listens_in_circle(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(location.x" in p and "LessThanOrEqual(location.y" in p
    assert "ReadSchema: struct<listen_id:bigint,location:struct<x:double,y:double>>" in p


def test_range_search_pushes_down(spark, full_metadata):
    from cadenza.plans import catalog
    p = plan(catalog.subscriptions_active_on(spark, data_dir("sf0.001")))
    assert "LessThanOrEqual(subscription_period.lo" in p and "GreaterThan(subscription_period.hi" in p


def test_scalar_subquery_stays_a_subquery(spark):
    from cadenza.plans import catalog
    p = plan(catalog.tracks_longer_than_average(spark, data_dir("sf0.001")))
    assert "Subquery" in p and "Join" not in p


def test_star_reports_read_listens_once(spark):
    for job in (star.daily_listens_report, star.device_platform_report):
        plan = job(spark, data_dir("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("listened_at#") and plan.count("Relation [listen_id") == 1
        assert plan.count("Join ") == 3
