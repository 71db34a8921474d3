"""Hand-worked cases of the model's rules, on rows built here."""

from __future__ import annotations
from decimal import Decimal

from finmart import schema as S
from finmart.plans.growth import growth_summary
from finmart.plans.mart import finance_mart, mart_rows
from finmart.plans.pnl import net_sales_by_month_scenario, pnl_summary
from finmart.sources import Sources
from tests.builders import make_company, make_growth, make_material, make_pnl

D = Decimal


def _company(spark):
    return make_company(spark, [dict(comp_code="C1", comp_code_desc="Company 1", g_gdivrep_desc="Div A",
                                     divrep_desc="Rep A", company="EU", company_desc="EUROPE", country="N7",
                                     country_desc="Norway", cdc_ent_desc="Sub 1", currency="NOK")])


def _material(spark, extra=()):
    rows = [dict(mat_sales="M1", salesorg="S1", distr_chan="D1", zcategry="CAT1", zcategry_desc="Category 1",
                 zsubcats="SC1", zsubcats_desc="Sub-category 1", zbreqty="BR1", zbreqty_desc="Brand 1",
                 zsubbr="SB1", zsubbr_desc="Sub-brand 1")]
    return make_material(spark, rows + list(extra))


def test_versions_are_filtered_and_decoded(spark):
    df = make_pnl(spark, [dict(version=v) for v in ["", "BNY", "E03", "E05", "E09", "E11", None, "e05", "BNY "]])
    got = sorted(r["VERSION"] for r in pnl_summary(df).collect())
    assert got == sorted(["Actual", "Budget", "Mar LE", "May LE", "Sep LE"])


def test_flag_filters(spark):
    df = make_pnl(spark, [
        dict(multi_pack_flag="9", inter_company_flag="8", net_sales=1),
        dict(multi_pack_flag="8", inter_company_flag="9", net_sales=2),
        dict(multi_pack_flag=None, inter_company_flag="0", net_sales=4),
        dict(multi_pack_flag="1", inter_company_flag="", net_sales=8),
    ])
    rows = pnl_summary(df).collect()
    assert [r["NET_SALES"] for r in rows] == [D("1.0000")]


def test_currency_duplicates_and_null_keys_are_dropped(spark):
    pairs = [("LC", "USD"), ("LC", "EUR"), ("GC", "USD"), (None, "EUR"), ("GC", None)]
    df = make_pnl(spark, [dict(currency_flag=f, currency=c) for f, c in pairs])
    got = sorted((r["CURRENCY_FLAG"], r["CURRENCY"]) for r in pnl_summary(df).collect())
    assert got == [("GC", "USD"), ("LC", "EUR")]


def test_blank_office_becomes_sentinel_and_merges(spark):
    df = make_pnl(spark, [dict(sales_office="", net_sales=1), dict(sales_office="NULL", net_sales=2),
                          dict(sales_office=None, net_sales=4)])
    got = {r["Sales Office"]: r["NET_SALES"] for r in pnl_summary(df).collect()}
    assert got == {"NULL": D("3.0000"), None: D("4.0000")}


def test_all_null_measure_sums_to_zero(spark):
    df = make_pnl(spark, [dict(net_sales=None), dict(net_sales=None)])
    rows = pnl_summary(df).collect()
    assert len(rows) == 1 and rows[0]["NET_SALES"] == D("0")


def test_commercial_investment_zero_fills_each_part(spark):
    df = make_pnl(spark, [dict(gross_to_net=10, media=None, contest_and_offers_premiums_and_on_packs=2,
                               consumer_promotion=-3)])
    assert pnl_summary(df).collect()[0]["COMMERCIAL_INVESTMENT"] == D("9")
    assert net_sales_by_month_scenario(df).collect()[0]["COMMERCIAL_INVESTMENT"] == D("9")


def test_pnl_summary_shape(spark):
    df = pnl_summary(make_pnl(spark, [{}]))
    assert len(df.columns) == 144
    assert all(str(f.dataType) == "DecimalType(38,4)" for f in df.schema.fields[48:])


def test_disposition_price_effect_voided_by_null_part(spark):
    g = make_growth(spark, [
        dict(mbcluster="DISPOSITION", mbnspi=1, mbconspi=2, mbcusspi=3),
        dict(mbcluster="DISPOSITION", mbnspi=10, mbconspi=None, mbcusspi=30),
    ])
    r = growth_summary(g, _company(spark), _material(spark)).collect()[0]
    assert (r["SPI_DISPOSITION"], r["NSPI"], r["CON_SPI"], r["CUS_SPI"]) == (D(6), D(11), D(2), D(33))


def test_cluster_splits_match_exactly(spark):
    g = make_growth(spark, [dict(mbcluster=c, mbsgavol=5) for c in ["ACQUISITION", "DISPOSITION", "acquisition"]])
    got = {r["MBCLUSTER"]: (r["VOL_ACQ"], r["VOL_DIS"], r["BASE_VOLUME"], r["ALL_IN_VOLUME"])
           for r in growth_summary(g, _company(spark), _material(spark)).collect()}
    assert got == {"ACQUISITION": (D(5), D(0), D(5), D(5)), "DISPOSITION": (D(0), D(5), D(5), D(5)),
                   "acquisition": (D(0), D(0), D(5), D(5))}


def test_growth_version_decoded_after_grouping(spark):
    g = make_growth(spark, [dict(mb_pvcp=v) for v in ["", "Actual", "E11", None]])
    got = sorted((r["VERSION"] or "~") for r in growth_summary(g, _company(spark), _material(spark)).collect())
    assert got == ["Actual", "Actual", "E11", "~"]


def test_two_descriptions_repeat_the_group(spark):
    extra = [dict(mat_sales="M2", salesorg="S1", distr_chan="D1", zcategry="CAT1", zcategry_desc="Category one",
                  zsubcats="SC1", zsubcats_desc="Sub-category 1", zbreqty="BR1", zbreqty_desc="Brand 1",
                  zsubbr="SB1", zsubbr_desc="Sub-brand 1")]
    g = make_growth(spark, [dict(mbsgavol=5)])
    sources = Sources(make_pnl(spark, []).limit(0), g, _material(spark, extra), _company(spark))
    rows = [r for r in mart_rows(sources).collect() if r["CURRENCY_FLAG"] is None]
    assert len(rows) == 2 and sum(r["BASE_VOLUME"] for r in rows) == D(10)
    assert rows[0].asDict() == rows[1].asDict()


def test_unknown_company_keeps_row_with_null_attributes(spark):
    g = make_growth(spark, [dict(comp_code="C9", mbsgavol=1)])
    r = growth_summary(g, _company(spark), _material(spark)).collect()[0]
    assert r["COMP_CODE"] == "C9" and r["DIVISION"] is None and r["COUNTRY"] is None


def test_geography_shift_as_published_and_aligned(spark):
    g = make_growth(spark, [dict(mbsgavol=1)])
    sources = Sources(make_pnl(spark, []).limit(0), g, _material(spark), _company(spark))
    shifted = mart_rows(sources).collect()[0]
    assert (shifted["Sales Organization"], shifted["REGION"], shifted["COUNTRY_ABBR"]) == ("EUROPE", "N7", None)
    aligned = mart_rows(sources, align_geography=True).collect()[0]
    assert (aligned["Sales Organization"], aligned["REGION"], aligned["COUNTRY_ABBR"]) == (None, "EUROPE", "N7")


def test_category_label_rules(spark):
    df = make_pnl(spark, [dict(category=c) for c in ["CAT3", "", "NULL", None]])
    sources = Sources(df, make_growth(spark, []).limit(0), _material(spark), _company(spark))
    got = sorted((r["CATEGORY_DESC"], "~" if r["CATEGORY"] is None else r["CATEGORY"])
                 for r in mart_rows(sources).collect())
    assert got == [("CAT3", "CAT3"), ("Other", ""), ("Other", "NULL"), ("Other", "~")]


def test_calendar_renames(spark):
    g = make_growth(spark, [dict(calmonth2="03", calmonth="199503")])
    r = growth_summary(g, _company(spark), _material(spark)).collect()[0]
    assert (r["MONTH"], r["CALYEARMONTH"]) == ("03", "199503")


def test_empty_facts_give_empty_mart_with_full_schema(spark):
    sources = Sources(make_pnl(spark, []), make_growth(spark, []), _material(spark), _company(spark))
    df = finance_mart(sources)
    assert df.columns == S.MART_COLUMNS and len(df.columns) == 161
    assert df.count() == 0
    from finmart.plans.mart import empty_mart

    assert [(f.name, f.dataType) for f in empty_mart(spark).schema] == [(f.name, f.dataType) for f in df.schema]


def test_reporting_columns_in_published_order():
    cols = S.MART_COLUMNS
    assert len(cols) == 161 and len(set(cols)) == 161
    assert cols[:5] == ["YEAR", "MONTH", "QUARTER", "CALYEARMONTH", "CALYEARQTR"]
    assert cols[13:17] == ["REGION_ABBR", "Sales Organization", "REGION", "COUNTRY_ABBR"]
    assert cols[25:27] == ["CATEGORY_DESC", "MBCLUSTER"]
    assert cols[49] == "Retail Environment / Middleman Description"
    assert cols[50:52] == ["BASE_VOLUME", "ALL_IN_VOLUME"] and cols[62] == "CUS_SPI"
    assert cols[63] == "TONS_TOTAL" and cols[78] == "COMMERCIAL_INVESTMENT"
    assert cols[119:121] == ["Future Advertising", "Division Reserves"]
    assert cols[158] == "Other (Var non TDC)" and cols[159:] == ["INGESTION_TIME", "BUILD_SOURCE"]
    assert len({c.lower() for c in cols}) == 161


def test_sources_from_catalog_and_missing_columns(spark, sf0001):
    import os

    import pytest

    from finmart.sources import MissingColumnsError, SourcePaths
    from finmart.sources.tables import SourcePaths as Paths

    names = {}
    for table in ("pnl_lines", "growth_lines", "material_sales", "company_codes"):
        spark.read.parquet(os.path.join(sf0001, f"{table}.parquet")).createOrReplaceTempView(f"catalog_{table}")
        names[table] = f"catalog_{table}"
    from_catalog = Sources.read(spark, SourcePaths.in_catalog(**names))
    from_files = Sources.from_folder(spark, sf0001)
    assert growth_summary(from_catalog.growth_lines, from_catalog.company_codes, from_catalog.material_sales).count() == \
        growth_summary(from_files.growth_lines, from_files.company_codes, from_files.material_sales).count()
    spark.read.parquet(os.path.join(sf0001, "growth_lines.parquet")).drop("mbsgafx").createOrReplaceTempView("narrow_growth")
    broken = Sources.read(spark, Paths.in_catalog(names["pnl_lines"], "narrow_growth", names["material_sales"],
                                                  names["company_codes"]))
    with pytest.raises(MissingColumnsError, match="mbsgafx"):
        broken.growth_lines


def test_category_label_from_description(spark):
    df = make_pnl(spark, [dict(category="CAT3", category_description="Snacks"),
                          dict(category="CAT4", category_description="NULL"),
                          dict(category=None, category_description=None)])
    g = make_growth(spark, [dict(zcategry="CAT1"), dict(zcategry="CAT9")])
    sources = Sources(df, g, _material(spark), _company(spark))
    got = sorted(r["CATEGORY_DESC"] for r in mart_rows(sources, category_label="description").collect())
    assert got == sorted(["Snacks", "Other", "Other", "Category 1", "Other"])
