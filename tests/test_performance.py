"""Reports on actual lines in group currency, on hand-worked rows."""

from __future__ import annotations

import datetime as dt

from finmart.plans import performance
from tests.builders import make_pnl


def test_forecast_uses_only_what_was_loaded(spark):
    early, late = (dt.datetime(2024, m, 10, tzinfo=dt.timezone.utc) for m in (7, 8))
    rows = [
        {"company_code": "C1", "calendar_month_year": "202401", "net_sales": 60, "load_time": early},
        {"company_code": "C1", "calendar_month_year": "202406", "net_sales": 60, "load_time": early},
        {"company_code": "C1", "calendar_month_year": "202406", "net_sales": 999, "load_time": late},
        {"company_code": "C2", "calendar_month_year": "201901", "net_sales": 5, "load_time": early},
        {"company_code": "C3", "calendar_month_year": "202406", "net_sales": 5, "load_time": late},
    ]
    found = performance.net_sales_forecast(make_pnl(spark, rows), dt.date(2024, 8, 1)).collect()
    months = [f"2024{m:02}" for m in range(7, 13)]
    assert {(r.COMP_CODE, r.CALYEARMONTH): r.forecast for r in found} == {
        (c, m): f for c, f in (("C1", 20.0), ("C2", 0.0)) for m in months
    }


def test_advertising_without_material_is_shared_by_net_sales(spark):
    rows = [
        {"material": "M1", "net_sales": 30, "margin": 10, "total_advertising": 1, "sub_brand": None},
        {"material": "M2", "net_sales": 10, "margin": 5, "total_advertising": 0, "sub_brand": None},
        {"material": "M3", "net_sales": -5, "margin": 0, "total_advertising": 0, "sub_brand": None},
        {"material": "", "net_sales": 0, "margin": 0, "total_advertising": 8, "sub_brand": None},
        {"material": None, "net_sales": 0, "margin": 0, "total_advertising": 7, "sub_brand": "nobody sells it"},
    ]
    found = {r.Material: (r.shared_advertising, r.contribution) for r in performance.material_contribution(make_pnl(spark, rows)).collect()}
    assert found == {"M1": (6.0, 3.0), "M2": (2.0, 3.0), "M3": (0.0, 0.0), None: (-8.0, -7.0)}


def test_price_volume_mix_adds_up(spark):
    def line(year, month, material, sales, tons):
        return {"calendar_year": year, "calendar_month": month, "material": material, "net_sales": sales, "tons": tons}

    rows = [
        line("2022", "01", "A", 100, 10), line("2022", "12", "A", 500, 50), line("2023", "01", "A", 180, 15),
        line("2022", "01", "gone", 7, 1), line("2023", "01", "new", 9, 1), line("2023", "01", "", 4, 0),
    ]
    (r,) = performance.price_volume_mix(make_pnl(spark, rows)).collect()
    assert (r.YEAR, r.volume_effect, r.price_effect, r.mix_effect) == ("2023", 50.0, 30.0, 0.0)
    assert [int(x) for x in (r.net_sales_pp, r.net_sales_cp, r.new_materials, r.dropped_materials, r.other_change)] == [107, 193, 9, -7, 4]
