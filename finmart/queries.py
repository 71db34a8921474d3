"""Runnable jobs: each takes a session and the folder holding the source tables.

The folder holds ``pnl_lines``, ``growth_lines``, ``material_sales`` and
``company_codes`` as ``<name>.parquet``. Every function returns a lazy
DataFrame; nothing runs until the caller writes or collects it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from finmart.plans import accruals, audits, distribution, growth, mart, names, performance, pnl, reconciliation, sums_log
from finmart.session import new_work_path
from finmart.sources import SourcePaths, Sources
from finmart.sources.load import read_table
from finmart.streaming import intake

# Watermark of the previous refresh: rows loaded at or after it are new.
LAST_REFRESH = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
# All rows at hand are loaded before this one.
NEXT_REFRESH = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
# First and last of the twelve months up to the last closed one.
LAST_YEAR_OF_ACTUALS = ("202310", "202409")
# The forecast uses what was loaded before this day.
FORECAST_DAY = dt.date(2024, 8, 1)


def _sources(spark: SparkSession, folder: str) -> Sources:
    return Sources.from_folder(spark, folder)


def pnl_summary(spark: SparkSession, folder: str) -> DataFrame:
    """P&L lines kept for reporting, summed over 48 dimensions into 96 measures."""
    return pnl.pnl_summary(_sources(spark, folder).pnl_lines)


def net_sales_by_month_scenario(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales, margin and commercial investment by month, company, currency and scenario."""
    return pnl.net_sales_by_month_scenario(_sources(spark, folder).pnl_lines)


def material_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """First and last month, active months, companies and lifetime totals per material."""
    return pnl.material_lifecycle(_sources(spark, folder).pnl_lines)


def scenario_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Actual net sales and margin against budget and latest estimates per month, company and currency."""
    return pnl.scenario_variance(_sources(spark, folder).pnl_lines)


def closed_period_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How each company's actual net sales of a month changed as late lines arrived."""
    return performance.closed_period_restatements(_sources(spark, folder).pnl_lines)


def customer_hierarchy_pnl(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales, trade terms and margin of every node of the customer hierarchy per year."""
    return performance.customer_hierarchy_pnl(_sources(spark, folder).pnl_lines)


def material_contribution(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly contribution of each material after its own and shared advertising."""
    return performance.material_contribution(_sources(spark, folder).pnl_lines)


def price_volume_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's change in net sales on the year before by volume, price, mix and range."""
    return performance.price_volume_mix(_sources(spark, folder).pnl_lines)


def net_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each company's expected monthly net sales for the half year from the last loaded month on."""
    return performance.net_sales_forecast(_sources(spark, folder).pnl_lines, FORECAST_DAY)


def growth_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Growth effects over 17 dimensions, labelled from the company and product masters."""
    s = _sources(spark, folder)
    return growth.growth_summary(s.growth_lines, s.company_codes, s.material_sales)


def growth_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Prior- to current-period net sales through volume, price and currency effects."""
    return growth.growth_bridge(_sources(spark, folder).growth_lines)


def fx_effect_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Currency effect per reporting currency and year, absolute and relative."""
    return growth.fx_effect_by_currency(_sources(spark, folder).growth_lines)


def acquisition_disposition_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Acquisition and disposal effects per company and year, with near-miss clusters."""
    return growth.acquisition_disposition_summary(_sources(spark, folder).growth_lines)


def finance_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The full reporting table (161 columns), tagged as a full build."""
    return mart.finance_mart(_sources(spark, folder))


def mart_division_summary(spark: SparkSession, folder: str) -> DataFrame:
    """P&L and growth net sales side by side per division and year, over the reporting table."""
    return mart.mart_division_summary(mart.mart_rows(_sources(spark, folder)))


def source_to_mart_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales of each source reconciled to the reporting table."""
    s = _sources(spark, folder)
    return mart.source_to_mart_totals(s, mart.mart_rows(s))


def load_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """NULL-holding and shared load keys of the reporting table, per branch."""
    return mart.load_key_audit(mart.mart_rows(_sources(spark, folder)))


def pnl_growth_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Actual USD P&L net sales against growth current-period net sales."""
    s = _sources(spark, folder)
    return reconciliation.pnl_growth_reconciliation(s.pnl_lines, s.growth_lines)


def product_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct code and description pairs of the four product levels."""
    return audits.product_lookups(_sources(spark, folder).material_sales)


def lookup_fanout_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Master codes that match several lookup rows."""
    s = _sources(spark, folder)
    return audits.lookup_fanout_audit(s.material_sales, s.company_codes)


def repeated_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Source records delivered more than once."""
    s = _sources(spark, folder)
    return audits.repeated_source_rows(s.pnl_lines, s.growth_lines)


def unmatched_company_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Growth company codes missing from the company master."""
    s = _sources(spark, folder)
    return audits.unmatched_company_codes(s.growth_lines, s.company_codes)


def unmatched_product_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Growth product codes the material master does not know."""
    s = _sources(spark, folder)
    return audits.unmatched_product_codes(s.growth_lines, s.material_sales)


def growth_line_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Validation issues of growth records, one row per record and issue.

    The issues are stored as a validation table under the shared folder and read
    back from it; the growth job keeps all records.
    """
    s = _sources(spark, folder)
    target = new_work_path(spark, "growth-line-issues")
    audits.validate_growth_lines(s.growth_lines, s.company_codes, target)
    return spark.read.parquet(target)


def mart_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the table from rows loaded before the last refresh, then bring it up to date with all rows.

    Table and log are stored under the session's shared folder; the refresh adds the sums of newer
    lines and replaces only the groups that they touch. Returns the refreshed table as stored.
    """
    sources, work = _sources(spark, folder), new_work_path(spark, "finance-mart")
    for as_of in (LAST_REFRESH, NEXT_REFRESH):
        sums_log.sync_mart(spark, sources, f"{work}/log", f"{work}/mart", as_of)
    return read_table(spark, f"{work}/mart")


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Customers in six segments by trade-terms and profitability, clustered to a stable assignment."""
    from finmart.plans.segments import customer_segments as segments

    return segments(_sources(spark, folder).pnl_lines)


def pnl_line_anomaly_model(spark: SparkSession, folder: str) -> DataFrame:
    """Every P&L line scored for unusual measure combinations within its peer group."""
    from finmart.plans.anomaly import pnl_line_anomaly_model as model

    return model(_sources(spark, folder).pnl_lines)


def growth_effect_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Growth records with missing effects filled, keeping the net sales bridge consistent."""
    from finmart.plans.imputation import growth_effect_imputation as impute

    return impute(_sources(spark, folder).growth_lines)


def mart_month_end_history(spark: SparkSession, folder: str) -> DataFrame:
    """The reporting table as known at every past month's end, and how much each month changed."""
    return sums_log.month_end_history(spark, _sources(spark, folder), new_work_path(spark, "mart-history"))


def growth_by_period_names(spark: SparkSession, folder: str) -> DataFrame:
    """Growth net sales by country and sub-brand under the names in use in each period."""
    s = _sources(spark, folder)
    return names.growth_by_period_names(s.growth_lines, s.pnl_lines)


def late_line_accrual(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales that closed months will still gain from late lines, as seen at the last refresh."""
    return accruals.late_line_accrual(_sources(spark, folder).pnl_lines, LAST_REFRESH)


def distribution_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """The ten sub-brands that most others of a customer's retail environment buy and it does not."""
    return distribution.distribution_gaps(_sources(spark, folder).pnl_lines, *LAST_YEAR_OF_ACTUALS)


def pnl_line_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Take in all P&L lines as a stream; records and net sales per company and month, copies counted apart."""
    target = new_work_path(spark, "pnl-intake")
    stream = intake.start_intake_stream(spark, SourcePaths.in_folder(folder).pnl_lines, f"{target}/tables", f"{target}/checkpoint")
    stream.awaitTermination()
    return intake.monthly_totals(spark, f"{target}/tables")
