"""Small source frames built row by row for rule tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from finmart import schema as S

T0 = dt.datetime(2023, 1, 15, tzinfo=dt.timezone.utc)


def pnl_schema() -> T.StructType:
    amounts = {src for _, src in S.PNL_MEASURES if src} | set(S.COMMERCIAL_INVESTMENT_PARTS)
    fields = [T.StructField(S.PNL_RECORD_ID, T.LongType()), T.StructField(S.PNL_LOAD_TIME, T.TimestampType())]
    for c in S.pnl_source_columns():
        fields.append(T.StructField(c, T.DecimalType(18, 4) if c in amounts else T.StringType()))
    return T.StructType(fields)


def pnl_defaults(i: int) -> dict:
    row = {f.name: (Decimal("0") if isinstance(f.dataType, T.DecimalType) else "x") for f in pnl_schema().fields}
    row.update(
        record_id=i, load_time=T0, calendar_year="2023", calendar_month="01", quarter="1",
        calendar_month_year="202301", calendar_year_quarter="20231", currency_flag="GC", currency="USD",
        value_type="010", version="", multi_pack_flag="", inter_company_flag="", sales_office="OFF1",
        geo_cluster="GEO1", category="CAT1",
    )
    return row


def make_pnl(spark, rows: list[dict]):
    schema = pnl_schema()
    full = []
    for i, r in enumerate(rows):
        d = pnl_defaults(i)
        d.update({k: (Decimal(str(v)) if isinstance(v, (int, float)) and k not in ("record_id",) else v) for k, v in r.items()})
        full.append(tuple(d[f.name] for f in schema.fields))
    return spark.createDataFrame(full, schema)


GROWTH_AMOUNTS = set(S.GROWTH_AMOUNTS)


def growth_schema() -> T.StructType:
    fields = [T.StructField(S.GROWTH_RECORD_ID, T.LongType()), T.StructField(S.GROWTH_LOAD_TIME, T.TimestampType())]
    for _, src in S.GROWTH_GROUP_DIMENSIONS:
        if src:
            fields.append(T.StructField(src, T.StringType()))
    for a in S.GROWTH_AMOUNTS:
        fields.append(T.StructField(a, T.DecimalType(18, 4)))
    return T.StructType(fields)


def make_growth(spark, rows: list[dict]):
    schema = growth_schema()
    full = []
    for i, r in enumerate(rows):
        d = {f.name: (Decimal("0") if f.name in GROWTH_AMOUNTS else "x") for f in schema.fields}
        d.update(
            recordid=i, load_ts=T0, calyear="2023", calquart1="1", calmonth2="01", calmonth="202301",
            calquarter="20231", currency="USD", vtype="010", mb_pvcp="", comp_code="C1", zcategry="CAT1",
            zsubcats="SC1", zbreqty="BR1", zsubbr="SB1", mbcluster="CORE",
        )
        d.update({k: (Decimal(str(v)) if isinstance(v, (int, float)) and k != "recordid" else v) for k, v in r.items()})
        full.append(tuple(d[f.name] for f in schema.fields))
    return spark.createDataFrame(full, schema)


def make_company(spark, rows: list[dict]):
    cols = ["comp_code", "comp_code_desc", "g_gdivrep_desc", "divrep_desc", "company", "company_desc",
            "country", "country_desc", "cdc_ent_desc", "currency"]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows],
                                 T.StructType([T.StructField(c, T.StringType()) for c in cols]))


def make_material(spark, rows: list[dict]):
    cols = ["mat_sales", "salesorg", "distr_chan", "zcategry", "zcategry_desc", "zsubcats", "zsubcats_desc",
            "zbreqty", "zbreqty_desc", "zsubbr", "zsubbr_desc"]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows],
                                 T.StructType([T.StructField(c, T.StringType()) for c in cols]))
