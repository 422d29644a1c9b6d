"""Jobs whose result plain SQL can state, checked against DuckDB on the same tables."""

import os

import pytest

from slowstreets.plans import jobs
from slowstreets.plans import oracles

from .compare import duck, duck_rows, spark_rows

# mercator outputs are large numbers: compare them to the millimetre
DIGITS = {"analysis_window_box": 3, "nodes_to_mercator": 3, "proximity_pairs": 4, "proximity_pairs_as_written": 4}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(oracles.ORACLES))
def test_job_matches_sql(spark, data_dir, name):
    df = getattr(jobs, name)(spark, data_dir)
    digits = DIGITS.get(name, 6)
    got = spark_rows(df, digits)
    want = duck_rows(duck(data_dir), oracles.ORACLES[name], df.columns, digits)
    assert got == want
