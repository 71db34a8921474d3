"""Every query with an SQL statement matches it on the sf0.01 and odd tables."""

from __future__ import annotations

import os

import pytest

from finmart import queries
from finmart.plans.oracle import load_sql, sql_names
from tests.compare import diff, duckdb_rows, spark_rows
from tests.conftest import data_root

ORACLE_QUERIES = sql_names()


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ORACLE_QUERIES)
def test_query_matches_sql(spark, name, folder_name):
    folder = os.path.join(data_root(), folder_name)
    df = getattr(queries, name)(spark, folder)
    names, expected = duckdb_rows(load_sql(name), folder)
    assert [c.lower() for c in df.columns] == [c.lower() for c in names]
    got = spark_rows(df)
    assert got == expected, diff(got, expected)
    assert sum(got.values()) > 0


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_reporting_rows_match_sql(spark, folder_name):
    from finmart.plans.mart import mart_rows
    from finmart.sources import Sources

    folder = os.path.join(data_root(), folder_name)
    df = mart_rows(Sources.from_folder(spark, folder))
    names, expected = duckdb_rows(load_sql("_mart_rows"), folder)
    assert df.columns == names and len(names) == 159
    got = spark_rows(df)
    assert got == expected, diff(got, expected)


@pytest.mark.parametrize("folder_name", ["sf0.01"])
def test_corrected_reading_differs_only_where_documented(spark, folder_name):
    from finmart.plans.mart import mart_rows
    from finmart.sources import Sources

    sources = Sources.from_folder(spark, os.path.join(data_root(), folder_name))
    published = mart_rows(sources).where("CURRENCY_FLAG IS NULL")
    aligned = mart_rows(sources, align_geography=True).where("CURRENCY_FLAG IS NULL")
    assert published.select("`Sales Organization`").subtract(aligned.select("REGION")).count() == 0
    assert published.select("REGION").subtract(aligned.select("COUNTRY_ABBR")).count() == 0
    assert aligned.where("`Sales Organization` IS NOT NULL").count() == 0
