"""Each rule gives the same result as a Column expression and as SQL text."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from finmart.functions import blank_to_sentinel, category_or_other, decode_version, sql, zero_if_null

TEXTS = ["", "NULL", None, "BNY", "BNY ", "E03", "E05", "e05", "E09", "E11", "Actual", "CAT3", " "]


def test_text_rules_agree(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], T.StructType([T.StructField("v", T.StringType())]))
    pairs = [
        (decode_version(F.col("v")), sql.decode_version("`v`")),
        (blank_to_sentinel(F.col("v")), sql.blank_to_sentinel("`v`")),
        (category_or_other(F.col("v")), sql.category_or_other("`v`")),
    ]
    for i, (col, text) in enumerate(pairs):
        rows = df.select(col.alias("a"), F.expr(text).alias("b")).collect()
        assert all(r["a"] == r["b"] for r in rows), i


def test_zero_fill_agrees(spark):
    schema = T.StructType([T.StructField("m", T.DecimalType(18, 4))])
    df = spark.createDataFrame([(Decimal("1.5"),), (None,), (Decimal("-2"),)], schema)
    rows = df.select(zero_if_null(F.col("m")).alias("a"), F.expr(sql.zero_if_null("`m`")).alias("b")).collect()
    assert [r["a"] for r in rows] == [r["b"] for r in rows] == [Decimal("1.5"), Decimal("0"), Decimal("-2")]
