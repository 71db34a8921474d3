"""Properties on random rows: totals survive the P&L summary and its roll-up."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from finmart import schema as S
from finmart.plans.pnl import net_sales_by_month_scenario, pnl_summary
from tests.builders import make_pnl

codes = st.sampled_from(["", "0", "1", "3", "8", "9", None])
versions = st.sampled_from(["", "BNY", "E03", "E05", "E09", "E11", "e05", "BNY ", None])
flags = st.sampled_from(["LC", "GC", None])
currencies = st.sampled_from(["USD", "EUR", None])
amounts = st.one_of(st.none(), st.decimals(min_value=-10**6, max_value=10**6, places=4, allow_nan=False))
offices = st.sampled_from(["", "NULL", None, "OFF1"])

row = st.fixed_dictionaries({
    "version": versions, "multi_pack_flag": codes, "inter_company_flag": codes,
    "currency_flag": flags, "currency": currencies, "net_sales": amounts, "margin": amounts,
    "sales_office": offices, "company_code": st.sampled_from(["C1", "C2"]),
})


def kept(r) -> bool:
    return (
        r["version"] in S.PNL_VERSIONS
        and r["multi_pack_flag"] in S.MULTI_PACK_FLAGS
        and r["inter_company_flag"] in S.INTER_COMPANY_FLAGS
        and r["currency_flag"] is not None
        and r["currency"] is not None
        and r["currency_flag"] + r["currency"] != "LCUSD"
    )


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=0, max_size=25))
def test_totals_survive_summary_and_rollup(spark, rows):
    df = make_pnl(spark, rows)
    expected = sum((r["net_sales"] or Decimal(0)) for r in rows if kept(r))
    summary = pnl_summary(df).collect()
    rollup = net_sales_by_month_scenario(df).collect()
    assert sum(r["NET_SALES"] for r in summary) == expected
    assert sum(r["NET_SALES"] for r in rollup) == expected
    assert all(r["NET_SALES"] is not None and r["MARGIN"] is not None for r in summary)
    per_company = {}
    for r in summary:
        per_company[r["COMP_CODE"]] = per_company.get(r["COMP_CODE"], 0) + r["COMMERCIAL_INVESTMENT"]
    for r in rollup:
        per_company[r["COMP_CODE"]] -= r["COMMERCIAL_INVESTMENT"]
    assert all(v == 0 for v in per_company.values())
