"""Column specifications for the finance reporting model.

One declarative list of dimensions and measures drives the renames, sums and
padding of every stage, so no stage spells out 161 columns by hand.

Source tables use lower-case snake_case names; the reporting table keeps the
business names (with spaces, dots, slashes and parentheses), so every name goes
through :func:`qcol` before it reaches a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Every amount is summed into this type; a decimal(18,4) input summed over
# billions of rows still fits, and all published measures share one type.
MEASURE_TYPE = T.DecimalType(38, 4)


def qcol(name: str) -> Column:
    """Column reference that is safe for names holding dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


# ---------------------------------------------------------------------------
# P&L branch (pnl_lines): dimensions in the order of the P&L summary.
# (output name, source column). Three are recoded before grouping: VERSION is
# decoded to a scenario label and the two sentinel columns map '' to 'NULL'.
# ---------------------------------------------------------------------------
PNL_DIMENSIONS: list[tuple[str, str]] = [
    ("YEAR", "calendar_year"),
    ("MONTH", "calendar_month"),
    ("QUARTER", "quarter"),
    ("CALYEARMONTH", "calendar_month_year"),
    ("CALYEARQTR", "calendar_year_quarter"),
    ("CURRENCY_FLAG", "currency_flag"),
    ("CURRENCY", "currency"),
    ("VALUE_TYPE", "value_type"),
    ("VERSION", "version"),
    ("COMP_CODE", "company_code"),
    ("DIVISION", "division_description"),
    ("REP_DIVISION", "reporting_division_description"),
    ("REGION_ABBR", "region"),
    ("Sales Organization", "sales_organization"),
    ("REGION", "region_description"),
    ("COUNTRY_ABBR", "country"),
    ("COUNTRY", "country_description"),
    ("CDC_ENT", "subsidiary"),
    ("SUBSIDIARY", "subsidiary_description"),
    ("PROFIT_CENTER", "business_segment_profit_center"),
    ("Sales Office", "sales_office"),
    ("Geo Cluster", "geo_cluster"),
    ("Sales Office Description", "sales_office_description"),
    ("Geo Cluster Description", "geo_cluster_description"),
    ("CATEGORY", "category"),
    ("SUB_CATEGORY", "sub_category"),
    ("BRAND", "brand_equity"),
    ("SUB_BRAND", "sub_brand"),
    ("CATEGORY_DESC", "category_description"),
    ("SUB_CATEGORY_DESC", "sub_category_description"),
    ("BRAND_DESC", "brand_equity_description"),
    ("SUB_BRAND_DESC", "sub_brand_description"),
    ("Material", "material"),
    ("Variant", "variant"),
    ("Variant Description", "variant_description"),
    ("Customer", "customer"),
    ("CUST_HIER_LVL_1", "cust_hier_lvl_1"),
    ("CUST_HIER_LVL_2", "cust_hier_lvl_2"),
    ("CUST_HIER_LVL_3", "cust_hier_lvl_3"),
    ("CUST_HIER_LVL_4", "cust_hier_lvl_4"),
    ("CUST_HIER_LVL_5", "cust_hier_lvl_5"),
    ("CUST_HIER_LVL_1_DESC", "cust_hier_lvl_1_description"),
    ("CUST_HIER_LVL_2_DESC", "cust_hier_lvl_2_description"),
    ("CUST_HIER_LVL_3_DESC", "cust_hier_lvl_3_description"),
    ("CUST_HIER_LVL_4_DESC", "cust_hier_lvl_4_description"),
    ("CUST_HIER_LVL_5_DESC", "cust_hier_lvl_5_description"),
    ("Retail Environment / Middleman", "retail_environment_middleman"),
    ("Retail Environment / Middleman Description", "retail_environment_middleman_description"),
]

# Dimensions whose empty string is published as the text 'NULL' (a real NULL stays NULL).
PNL_SENTINEL_DIMENSIONS = ("Sales Office", "Geo Cluster")

# P&L measures in the order of the P&L summary: (output name, source column).
# Each is the zero-filled sum of one source amount. Four amounts are published
# twice under two names (division reserves, operating profit, gross profit).
PNL_MEASURES: list[tuple[str, str]] = [
    ("TONS_TOTAL", "tons"),
    ("PIECES_TOTAL", "pieces"),
    ("GROSS_SALES(NET)", "gross_sales_net"),
    ("GROSS_TO_NET", "gross_to_net"),
    ("NET_SALES", "net_sales"),
    ("VARIABLE_COST", "variable_costs"),
    ("CONSUMER_INVESTMENT", "consumer_investment"),
    ("CUSTOMER_INVESTMENT", "customer_investment"),
    ("MARGIN", "margin"),
    ("TOTAL_NVOS", "non_variable_overhead"),
    ("OPERATING_CONTRIBUTION", "operating_contribution"),
    ("TOTAL_ADVERTISING", "total_advertising"),
    ("DIF_RESERVES", "division_reserves"),
    ("Division Reserves", "division_reserves"),
    ("OPERATING_PROFIT", "operating_profit"),
    ("GROSS_PROFIT_MARGIN", "gross_profit"),
    ("COMMERCIAL_INVESTMENT", None),  # four zero-filled sums added; see COMMERCIAL_INVESTMENT_PARTS
    ("MEDIA", "media"),
    ("CONSUMER_PROMOTION", "consumer_promotion"),
    ("CASES", "cases"),
    ("SPECIAL_PACK_FG", "special_pack_fg"),
    ("COUPONS", "coupons"),
    ("C&O - REB/PAY", "c_and_o_reb_pay"),
    ("PERMANENT_PRICE_REDUCTION", "permanent_price_reduction"),
    ("TEMPRARY_PRICE_REDUCTION", "temporary_price_reduction"),
    ("EVERY_DAY_LOW_PRICE", "every_day_low_price"),
    ("CLOSEOUTS", "closeouts"),
    ("INVENTORY_PRICE_REDUCTION", "inventory_price_reduction"),
    ("PROMPT_PAYMENT", "prompt_payment"),
    ("EFFICIENCY_DRIVERS", "efficiency_drivers"),
    ("BUSINESS_BUILDERS_DIRECT", "business_builders_direct"),
    ("ASSORTMENT", "assortment"),
    ("CUSTOMER_PROMOTIONS", "customer_promotions"),
    ("GROWTH_DIRECT", "growth_direct"),
    ("NEW_PRODUCT_INCENTIVE", "new_product_incentive"),
    ("SHOPPERS_MARKETING", "shoppers_marketing"),
    ("BUSINESS_BUILDERS_INDIRECT", "business_builders_indirect"),
    ("Middleman Performance", "middleman_performance"),
    ("Middleman Infrastructure", "middleman_infrastructure"),
    ("Growth Indirect", "growth_indirect"),
    ("Indirect Retailer Investment", "indirect_retailer_investment"),
    ("Other Customer Investment", "other_customer_investment"),
    ("Listing Allowances", "listing_allowances"),
    ("Non Performance Trade Payment", "non_performance_trade_payment"),
    ("Net Working Media", "net_working_media"),
    ("Net Production Cost", "net_production_cost"),
    ("Other Media", "other_media"),
    ("Couponing Distrib. and Printing", "couponing_distrib_and_printing"),
    ("Sampling", "sampling"),
    ("Contests - Prizes / Publicity", "contests_prizes_publicity"),
    ("House to House Sell", "house_to_house_sell"),
    ("Prof Relations", "prof_relations"),
    ("School Program", "school_program"),
    ("Display and Printed Matter(Total)", "display_and_printed_matter_total"),
    ("3rd Party Consumer Insights", "third_party_consumer_insights"),
    ("Other Promotion - 3rd Party Payments", "other_promotion_third_party_payments"),
    ("In-store Promotion - 3rd Party Payments", "in_store_promotion_third_party_payments"),
    ("Future Advertising", "future_advertising"),
    ("Operating Profit", "operating_profit"),
    ("Net Profit After Tax", "net_profit_after_tax"),
    ("Gross Profit", "gross_profit"),
    ("Invoiced Sales", "invoiced_sales"),
    ("Variable Manufacturing Expenses", "variable_manufacturing_expenses"),
    ("Purchase Finished Goods", "purchase_finished_goods"),
    ("Duties on Import FG", "duties_on_import_fg"),
    ("Variable Factory Costs", "variable_factory_costs"),
    ("Packing Material", "packing_material"),
    ("Raw Materials", "raw_materials"),
    ("Other VFC", "other_vfc"),
    ("Sourcing Expense", "sourcing_expense"),
    ("Conversion Labor", "conversion_labor"),
    ("Conversion Expense", "conversion_expense"),
    ("Other (Other VFC)", "other_other_vfc"),
    ("variable variances", "variable_variances"),
    ("PPV Variance", "ppv_variance"),
    ("Loss & Gain Variance", "loss_and_gain_variance"),
    ("Other Variable Variances", "other_variable_variances"),
    ("Co-Packing Costs", "co_packing_costs"),
    ("Variable Logistics Costs", "variable_logistics_costs"),
    ("Replenish. Freight Local", "replenish_freight_local"),
    ("Replenishment Freight ICO", "replenishment_freight_ico"),
    ("Warehousing Variable", "warehousing_variable"),
    ("Warehousing Variable ICO", "warehousing_variable_ico"),
    ("Variable Warehouse Variance", "variable_warehouse_variance"),
    ("Freight to Customers", "freight_to_customers"),
    ("Other (VLC)", "other_vlc"),
    ("OTHER VARIABLE TDC RELATED", "other_variable_tdc_related"),
    ("Economic Margin Adjustment", "economic_margin_adjustment"),
    ("Revaluation", "revaluation"),
    ("Contest & Offers - Premiums and On-packs", "contest_and_offers_premiums_and_on_packs"),
    ("Other (Var. TDC)", "other_var_tdc"),
    ("Green Dot", "green_dot"),
    ("OTHER VARIABLE NON TDC RELATED", "other_variable_non_tdc_related"),
    ("Bad Debts", "bad_debts"),
    ("Sales Commissions", "sales_commissions"),
    ("Other (Var non TDC)", "other_var_non_tdc"),
]

# Commercial investment: gross-to-net, media, contest premiums and on-packs,
# and consumer promotion, each zero-filled before they are added.
COMMERCIAL_INVESTMENT_PARTS = (
    "gross_to_net",
    "media",
    "contest_and_offers_premiums_and_on_packs",
    "consumer_promotion",
)

# Filter-only flags of pnl_lines.
PNL_FILTER_COLUMNS = ("multi_pack_flag", "inter_company_flag")

# Load-time column of each fact (used by incremental refreshes and audits).
PNL_LOAD_TIME = "load_time"
GROWTH_LOAD_TIME = "load_ts"
PNL_RECORD_ID = "record_id"
GROWTH_RECORD_ID = "recordid"

# ---------------------------------------------------------------------------
# Business rules stated as values.
# ---------------------------------------------------------------------------
# P&L versions kept by the summary ('' is actuals).
PNL_VERSIONS = ("", "BNY", "E03", "E05", "E09")
# Multi-pack flags kept by the summary.
MULTI_PACK_FLAGS = ("", "0", "3", "8", "9")
# Inter-company flags kept by the summary (no '9').
INTER_COMPANY_FLAGS = ("", "0", "3", "8")
# Currency flag and currency concatenated; this pair repeats the group-currency line.
DUPLICATE_CURRENCY_KEY = "LCUSD"
# Scenario labels of version codes; any other code passes unchanged.
VERSION_LABELS = {
    "": "Actual",
    "BNY": "Budget",
    "E03": "Mar LE",
    "E05": "May LE",
    "E09": "Sep LE",
}
# Portfolio clusters with their own volume and price splits.
CLUSTER_ACQUISITION = "ACQUISITION"
CLUSTER_DISPOSITION = "DISPOSITION"
# Category label for a missing category code.
CATEGORY_OTHER = "Other"
CATEGORY_MISSING_CODES = ("", "NULL")

# ---------------------------------------------------------------------------
# Growth branch (growth_lines).
# ---------------------------------------------------------------------------
# Grouping dimensions of the growth summary in output order:
# (output name, source column); CURRENCY_FLAG has no source and is NULL.
GROWTH_GROUP_DIMENSIONS: list[tuple[str, str | None]] = [
    ("YEAR", "calyear"),
    ("MONTH", "calmonth2"),
    ("QUARTER", "calquart1"),
    ("CALYEARMONTH", "calmonth"),
    ("CALYEARQTR", "calquarter"),
    ("CURRENCY_FLAG", None),
    ("CURRENCY", "currency"),
    ("VALUE_TYPE", "vtype"),
    ("VERSION", "mb_pvcp"),
    ("COMP_CODE", "comp_code"),
    ("CDC_ENT", "cdc_ent"),
    ("BUSINESS_SEGMENT", "mbbusseg"),
    ("CATEGORY", "zcategry"),
    ("SUB_CATEGORY", "zsubcats"),
    ("BRAND", "zbreqty"),
    ("SUB_BRAND", "zsubbr"),
    ("MBCLUSTER", "mbcluster"),
]

# Company attributes joined onto growth rows: (output name, company_codes column).
COMPANY_ATTRIBUTES: list[tuple[str, str]] = [
    ("DIVISION", "g_gdivrep_desc"),
    ("REP_DIVISION", "divrep_desc"),
    ("REGION_ABBR", "company"),
    ("REGION", "company_desc"),
    ("COUNTRY_ABBR", "country"),
    ("COUNTRY", "country_desc"),
    ("SUBSIDIARY", "cdc_ent_desc"),
]

# Product levels: (level, growth/material code column, material text column,
# output code name, output description name).
PRODUCT_LEVELS: list[tuple[str, str, str, str, str]] = [
    ("CATEGORY", "zcategry", "zcategry_desc", "CATEGORY", "CATEGORY_DESC"),
    ("SUB_CATEGORY", "zsubcats", "zsubcats_desc", "SUB_CATEGORY", "SUB_CATEGORY_DESC"),
    ("BRAND", "zbreqty", "zbreqty_desc", "BRAND", "BRAND_DESC"),
    ("SUB_BRAND", "zsubbr", "zsubbr_desc", "SUB_BRAND", "SUB_BRAND_DESC"),
]

# Growth measures in output order: (output name, source column or None for a
# conditional split computed per row before summing).
GROWTH_MEASURES: list[tuple[str, str | None]] = [
    ("BASE_VOLUME", "mbsgavol"),
    ("ALL_IN_VOLUME", "mbsgavol"),
    ("SPI", "mbsgaasp"),
    ("FX", "mbsgafx"),
    ("NET_SALES_CP", "mbns_cp"),
    ("NET_SALES_PP", "mbns_pp"),
    ("VOL_ACQ", None),
    ("VOL_DIS", None),
    ("SPI_DISPOSITION", None),
    ("FX_DISPOSITION", None),
    ("NSPI", "mbnspi"),
    ("CON_SPI", "mbconspi"),
    ("CUS_SPI", "mbcusspi"),
]
GROWTH_MEASURE_NAMES = [name for name, _ in GROWTH_MEASURES]

# Every growth amount that the model reads.
GROWTH_AMOUNTS = ("mbsgavol", "mbsgaasp", "mbsgafx", "mbns_cp", "mbns_pp", "mbnspi", "mbconspi", "mbcusspi")

# Growth summary columns in output order.
GROWTH_SUMMARY_COLUMNS: list[str] = (
    [name for name, _ in GROWTH_GROUP_DIMENSIONS[:12]]
    + [name for name, _ in COMPANY_ATTRIBUTES]
    + ["CATEGORY", "SUB_CATEGORY", "BRAND", "SUB_BRAND"]
    + ["CATEGORY_DESC", "SUB_CATEGORY_DESC", "BRAND_DESC", "SUB_BRAND_DESC"]
    + ["MBCLUSTER"]
    + GROWTH_MEASURE_NAMES
)

# ---------------------------------------------------------------------------
# Reporting table (mart).
# ---------------------------------------------------------------------------
MART_DIMENSIONS: list[str] = [
    "YEAR", "MONTH", "QUARTER", "CALYEARMONTH", "CALYEARQTR",
    "CURRENCY_FLAG", "CURRENCY", "VALUE_TYPE", "VERSION", "COMP_CODE",
    "CDC_ENT", "DIVISION", "REP_DIVISION", "REGION_ABBR", "Sales Organization",
    "REGION", "COUNTRY_ABBR", "COUNTRY", "SUBSIDIARY", "PROFIT_CENTER",
    "BUSINESS_SEGMENT", "Sales Office", "Geo Cluster", "Sales Office Description", "Geo Cluster Description",
    "CATEGORY_DESC", "MBCLUSTER", "SUB_CATEGORY_DESC", "BRAND_DESC", "SUB_BRAND_DESC",
    "CATEGORY", "SUB_CATEGORY", "BRAND", "SUB_BRAND", "Material",
    "Variant", "Variant Description", "Customer",
    "CUST_HIER_LVL_1", "CUST_HIER_LVL_2", "CUST_HIER_LVL_3", "CUST_HIER_LVL_4", "CUST_HIER_LVL_5",
    "CUST_HIER_LVL_1_DESC", "CUST_HIER_LVL_2_DESC", "CUST_HIER_LVL_3_DESC", "CUST_HIER_LVL_4_DESC",
    "CUST_HIER_LVL_5_DESC",
    "Retail Environment / Middleman", "Retail Environment / Middleman Description",
]

# In the reporting table the second division-reserves column follows future advertising.
MART_PNL_MEASURES: list[str] = [
    name for name, _ in PNL_MEASURES if name != "Division Reserves"
]
MART_PNL_MEASURES.insert(MART_PNL_MEASURES.index("Future Advertising") + 1, "Division Reserves")

MART_MEASURES: list[str] = GROWTH_MEASURE_NAMES + MART_PNL_MEASURES
AUDIT_COLUMNS = ("INGESTION_TIME", "BUILD_SOURCE")
MART_COLUMNS: list[str] = MART_DIMENSIONS + MART_MEASURES + list(AUDIT_COLUMNS)

# Delete-then-insert key of the reporting table.
LOAD_KEY: list[str] = [
    "CALYEARMONTH", "CURRENCY_FLAG", "VALUE_TYPE", "VERSION", "COMP_CODE",
    "PROFIT_CENTER", "BUSINESS_SEGMENT", "SUB_BRAND", "MBCLUSTER", "Material",
    "Variant", "CUST_HIER_LVL_1", "CUST_HIER_LVL_2", "CUST_HIER_LVL_3", "CUST_HIER_LVL_4",
    "CUST_HIER_LVL_5",
]

# Build tags of the BUILD_SOURCE audit column.
BUILD_FULL = "full"
BUILD_INCREMENTAL = "incremental"


def pnl_source_columns() -> list[str]:
    """Every pnl_lines column the P&L summary reads (dimensions, flags, amounts)."""
    seen: dict[str, None] = {}
    for _, src in PNL_DIMENSIONS:
        seen[src] = None
    for src in PNL_FILTER_COLUMNS:
        seen[src] = None
    for _, src in PNL_MEASURES:
        if src is not None:
            seen[src] = None
    for src in COMMERCIAL_INVESTMENT_PARTS:
        seen[src] = None
    return list(seen)
