"""Every job with a ``<JOB>_SQL`` twin returns the same rows and columns as DuckDB."""

import importlib
import pkgutil

import pytest

import cadenza.plans
from tests.compare import assert_same_rows, columns_of_duck, duck, rows_of_duck, rows_of_spark
from tests.conftest import data_dir


def _pairs():
    out = []
    for info in pkgutil.iter_modules(cadenza.plans.__path__):
        mod = importlib.import_module(f"cadenza.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and isinstance(getattr(mod, attr), str):
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, attr), id=f"{info.name}.{fn.__name__}"))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request):
    base = data_dir(request.param)
    return base, duck(base)


@pytest.mark.parametrize("job,sql", _pairs())
def test_matches_duckdb(spark, dataset, job, sql):
    base, con = dataset
    result = job(spark, base)
    assert result.columns == columns_of_duck(con, sql)
    assert_same_rows(rows_of_spark(result), rows_of_duck(con, sql))
