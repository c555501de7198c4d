"""Each job against its DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from campaignkit import jobs, schemas
from campaignkit.plans.reference_sql import available, reference_sql
from tests.compare import diff

def _duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in schemas.INPUTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _check(spark, folder: str, name: str) -> None:
    got = getattr(jobs, name)(spark, folder).toPandas()
    want = _duck(folder).execute(reference_sql(name)).df()
    problem = diff(got, want)
    assert not problem, f"{name}:\n{problem}"


@pytest.mark.parametrize("name", available())
def test_every_reference_query_at_smallest_scale(spark, data_dir, name):
    _check(spark, f"{data_dir}/sf0.001", name)


@pytest.mark.parametrize("name", available())
def test_reference_queries_at_sf001(spark, data_dir, name):
    _check(spark, f"{data_dir}/sf0.01", name)


@pytest.mark.parametrize("name", available())
def test_reference_queries_on_odd_rows(spark, data_dir, name):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows copy next to the scale folders")
    _check(spark, folder, name)
