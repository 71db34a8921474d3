"""DataFrame operators of the finance model: filters, aggregates, lookups, union, load."""

from finmart.operators.aggregates import agg_growth, agg_pnl_wide
from finmart.operators.filters import (
    actual_group_currency_lines,
    filter_currency_duplicates,
    filter_intercompany,
    filter_multi_pack,
    filter_versions,
    loaded_before,
    loaded_since,
    pnl_reporting_filter,
)
from finmart.operators.lookups import (
    company_lookup,
    distinct_lookup,
    join_company,
    join_product_descriptions,
    product_level_lookups,
)
from finmart.operators.union import (
    add_audit_columns,
    pad_growth_branch,
    pad_pnl_branch,
    union_all_facts,
)

__all__ = [
    "actual_group_currency_lines",
    "add_audit_columns",
    "agg_growth",
    "agg_pnl_wide",
    "company_lookup",
    "distinct_lookup",
    "filter_currency_duplicates",
    "filter_intercompany",
    "filter_multi_pack",
    "filter_versions",
    "join_company",
    "join_product_descriptions",
    "loaded_before",
    "loaded_since",
    "pad_growth_branch",
    "pad_pnl_branch",
    "pnl_reporting_filter",
    "product_level_lookups",
    "union_all_facts",
]
