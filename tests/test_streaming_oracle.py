"""Each streaming job's final output equals its batch definition in DuckDB."""

import importlib

import pytest

from tests.compare import assert_same_rows, columns_of_duck, duck, rows_of_duck, rows_of_spark
from tests.conftest import data_dir

jobs = importlib.import_module("cadenza.streaming.jobs")
PAIRS = [(getattr(jobs, a[:-4].lower()), getattr(jobs, a)) for a in dir(jobs) if a.endswith("_SQL")]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_stream_matches_batch(spark, name, job, sql):
    base = data_dir(name)
    con = duck(base)
    result = job(spark, base)
    assert result.columns == columns_of_duck(con, sql)
    assert_same_rows(rows_of_spark(result), rows_of_duck(con, sql))
