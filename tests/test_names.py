"""Names that changed over time, on hand-worked rows."""

from __future__ import annotations

from finmart.plans.names import growth_by_period_names, name_history
from tests.builders import make_growth, make_pnl


def test_each_month_keeps_its_own_name(spark):
    lines = [("202302", "Swaziland "), ("202302", "Swaziland"), ("202302", "Eswatini"), ("202304", "Swaziland"), ("202306", "Eswatini"), ("202307", " "), ("202308", None)]
    pnl = make_pnl(spark, [{"calendar_month_year": m, "company_code": "C1", "country_description": n, "sub_brand": "SB1", "sub_brand_description": "One"} for m, n in lines])
    history = sorted(map(tuple, name_history(pnl, "company_code", "country_description").collect()))
    assert history == [("C1", "Eswatini", "202306", None), ("C1", "Swaziland", "", "202306")]
    growth = make_growth(spark, [
        {"calmonth": "202301", "mbns_cp": 1}, {"calmonth": "202305", "mbns_cp": 2}, {"calmonth": "202306", "mbns_cp": 4},
        {"calmonth": "202312", "mbns_cp": None}, {"calmonth": "202306", "comp_code": None, "zsubbr": "unknown", "mbns_cp": 8},
        {"calmonth": "202306", "currency": "EUR", "mbns_cp": 16},
    ])
    found = {(r.COUNTRY, r.SUB_BRAND_DESC): (r.n_rows, int(r.net_sales_cp)) for r in growth_by_period_names(growth, pnl).collect()}
    assert found == {("Swaziland", "One"): (2, 3), ("Eswatini", "One"): (2, 4), (None, None): (1, 8)}
