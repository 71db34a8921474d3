"""Clustering, anomaly scoring and imputation, checked by properties and held-out data."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb
from pyspark.sql import functions as F

from finmart.plans.anomaly import pnl_line_anomaly_model
from finmart.plans.imputation import EFFECTS, growth_effect_imputation
from finmart.plans.segments import FEATURES, customer_segments
from finmart.sources import Sources
from tests.builders import make_growth, make_pnl
from tests.conftest import data_root

FEATURE_SQL = """
WITH t AS (
    SELECT customer, sum(gross_sales_net) g, sum(gross_to_net) t, sum(net_sales) n, sum(margin) m
    FROM pnl_lines
    WHERE version = '' AND currency_flag = 'GC'
      AND multi_pack_flag IN ('', '0', '3', '8', '9') AND inter_company_flag IN ('', '0', '3', '8')
      AND (currency_flag || currency) <> 'LCUSD' AND customer IS NOT NULL AND trim(customer) <> ''
    GROUP BY customer
)
SELECT customer, coalesce(t, 0)::DOUBLE / g::DOUBLE, coalesce(m, 0)::DOUBLE / n::DOUBLE, log10(n::DOUBLE)
FROM t WHERE g > 0 AND n > 0
"""


def test_customer_segments_are_stable_and_use_six(spark):
    folder = os.path.join(data_root(), "sf0.01")
    rows = customer_segments(Sources.from_folder(spark, folder).pnl_lines).collect()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pnl_lines AS SELECT * FROM read_parquet('{folder}/pnl_lines.parquet')")
    expected = {r[0]: r[1:] for r in con.execute(FEATURE_SQL).fetchall()}
    assert {r["Customer"] for r in rows} == set(expected)
    for r in rows:
        assert all(math.isclose(a, b, rel_tol=1e-12) for a, b in zip((r.f1, r.f2, r.f3), expected[r["Customer"]]))
    segments = {r["segment"] for r in rows}
    assert segments == set(range(6))
    centroids = {}
    for s in segments:
        members = [r for r in rows if r["segment"] == s]
        centroids[s] = tuple(sum(m[f] for m in members) / len(members) for f in FEATURES)
    for r in rows:
        d = {s: sum((r[f] - c[i]) ** 2 for i, f in enumerate(FEATURES)) for s, c in centroids.items()}
        assert d[r["segment"]] <= min(d.values()) * (1 + 1e-9) + 1e-12


def test_anomaly_model_ranks_injected_lines_first(spark):
    normal = []
    for i in range(300):
        ns = 1000 + (i % 37) * 10
        normal.append(dict(company_code="C1", category="CAT1", net_sales=ns, margin=round(ns * (0.30 + (i % 7) * 0.01), 2),
                           gross_sales_net=ns * 1.25, gross_to_net=round(ns * (0.20 + (i % 5) * 0.01), 2),
                           variable_costs=round(ns * (0.50 + (i % 3) * 0.01), 2)))
    # Made-up unusual lines for the test: margin above sales, costs far above sales, huge rebate.
    odd = [
        dict(company_code="C1", category="CAT1", net_sales=1000, margin=5000, gross_sales_net=1250,
             gross_to_net=250, variable_costs=500),
        dict(company_code="C1", category="CAT1", net_sales=1000, margin=300, gross_sales_net=1250,
             gross_to_net=250, variable_costs=9000),
        dict(company_code="C1", category="CAT1", net_sales=1000, margin=300, gross_sales_net=1250,
             gross_to_net=12000, variable_costs=500),
    ]
    # Odd rows: NULL and zero measures still get a score.
    blanks = [dict(company_code="C1", category=None, net_sales=None, margin=None, gross_sales_net=0,
                   gross_to_net=None, variable_costs=None)]
    df = make_pnl(spark, normal + odd + blanks)
    scored = pnl_line_anomaly_model(df, review_share=0.01)
    rows = scored.orderBy(F.desc("anomaly_score")).collect()
    assert len(rows) == len(normal) + len(odd) + len(blanks)
    assert {r["record_id"] for r in rows[:3]} == {300, 301, 302}
    assert all(r["is_outlier"] for r in rows[:3])
    assert sum(r["is_outlier"] for r in rows[3:]) == 0
    assert {r["top_feature"] for r in rows[:3]} == {"margin_ratio", "cost_ratio", "gtn_ratio"}


def test_imputation_recovers_held_out_effects(spark):
    folder = os.path.join(data_root(), "sf0.01")
    lines = Sources.from_folder(spark, folder).growth_lines
    amounts = list(EFFECTS) + ["mbnspi", "mbconspi", "mbcusspi", "mbns_cp", "mbns_pp"]
    complete = lines.where(" AND ".join(f"{c} IS NOT NULL" for c in amounts))
    # Hold out one effect per record (rotating), two effects on every seventh record.
    slot = F.col("recordid") % 3
    held = complete.select(
        "*",
        *[F.col(e).alias(f"true_{e}") for e in EFFECTS],
    )
    for i, e in enumerate(EFFECTS):
        two = (F.col("recordid") % 7 == 0) & (((slot + 1) % 3) == i)
        held = held.withColumn(e, F.when((slot == i) | two, F.lit(None)).otherwise(F.col(e)))
    truth_cols = [f"true_{e}" for e in EFFECTS]
    result = growth_effect_imputation(held.drop(*truth_cols))
    joined = result.join(held.select("recordid", *truth_cols).dropDuplicates(["recordid"]), "recordid").collect()
    assert len(result.collect()) == held.count()
    single = [r for r in joined if r["imputation_method"] == "bridge"]
    assert len(single) > 100
    for r in single:
        for e in EFFECTS:
            assert abs(r[e] - r[f"true_{e}"]) <= Decimal("0.0005")
    allocated = [r for r in joined if r["imputation_method"] == "allocated"]
    assert len(allocated) > 10
    for r in allocated:
        assert r["mbns_cp"] - r["mbns_pp"] - sum(r[e] for e in EFFECTS) == 0


def test_imputation_keeps_all_records_and_known_values(spark):
    folder = os.path.join(data_root(), "odd")
    lines = Sources.from_folder(spark, folder).growth_lines
    out = growth_effect_imputation(lines)
    assert out.count() == lines.count()
    original = {r["recordid"]: r for r in lines.collect()}
    for r in out.collect():
        o = original[r["recordid"]]
        for c in list(EFFECTS) + ["mbns_cp", "mbns_pp"]:
            if o[c] is not None:
                assert r[c] == o[c]
            elif r[c] is not None:
                assert c in r["imputed"]


def test_imputation_without_prior_sales_in_the_group(spark):
    """A newly launched sub-brand has no prior sales, so its group has no rates."""
    schema = Sources.from_folder(spark, os.path.join(data_root(), "sf0.001")).growth_lines.schema
    base = dict.fromkeys(schema.names) | {"comp_code": "C1", "zsubbr": "S", "calyear": "2024", "currency": "USD"}
    amounts = ("mbsgavol", "mbsgaasp", "mbsgafx", "mbnspi", "mbconspi", "mbcusspi", "mbns_pp", "mbns_cp")
    cases = [
        (5, 3, 2, 1, 1, 1, 0, 10),
        (None, 3, 2, 1, 1, 1, None, 10),
        (None, None, 2, 1, 1, None, None, None),
        (None, None, None, None, None, None, 0, None),
    ]
    rows = [
        tuple((base | {"recordid": i} | {a: None if v is None else Decimal(v) for a, v in zip(amounts, case)}).values())
        for i, case in enumerate(cases)
    ]
    for r in growth_effect_imputation(spark.createDataFrame(rows, schema)).collect():
        assert all(r[e] is not None for e in EFFECTS)
        assert r["mbns_cp"] == r["mbns_pp"] + sum(r[e] for e in EFFECTS)


def test_anomaly_scores_are_finite_and_see_lines_without_sales(spark):
    usual = dict(company_code="C1", category="CAT1", gross_sales_net=1250, gross_to_net=250)
    lines = [dict(usual, net_sales=1000 + i, margin=300 + i % 9, variable_costs=500 + i % 7) for i in range(200)]
    lines.append(dict(usual, net_sales=-100_000_000, margin=300, variable_costs=500))
    lines.append(dict(usual, net_sales=0, margin=5_000_000, variable_costs=9_000_000))
    rows = pnl_line_anomaly_model(make_pnl(spark, lines), review_share=0.01).orderBy(F.desc("anomaly_score")).collect()
    assert all(math.isfinite(r["anomaly_score"]) for r in rows)
    assert {r["record_id"] for r in rows[:2]} == {200, 201}


def test_anomaly_scores_do_not_jump_as_a_group_grows(spark):
    def score(lines_in_group):
        big = [dict(company_code="C1", category="A", net_sales=1000 + i, margin=300 + i % 50) for i in range(300)]
        small = [dict(company_code="C1", category="B", net_sales=2000 + i % 5, margin=700 + i % 3) for i in range(lines_in_group)]
        rows = pnl_line_anomaly_model(make_pnl(spark, big + small)).where("record_id = 300").collect()
        return rows[0]["anomaly_score"]

    assert abs(score(21) / score(19) - 1) < 0.2


def test_imputation_survives_tiny_zero_and_negative_prior_sales(spark):
    rows = []
    for brand, prior, volume in (("new", 0.0001, 1_000_000), ("zero", 0, 500), ("back", -2000, -100), ("shrunk", 1000, -999.9999)):
        known = {"zsubbr": brand, "mbsgaasp": 0, "mbsgafx": 0}
        rows += [
            {**known, "mbns_pp": prior, "mbsgavol": volume, "mbns_cp": round(prior + volume, 4)},
            {**known, "mbns_pp": 5_000_000_000, "mbsgavol": None, "mbns_cp": None},
            {**known, "mbns_pp": None, "mbsgavol": None, "mbns_cp": 5_000_000_000},
            {**known, "mbns_pp": None, "mbsgavol": None, "mbns_cp": None},
        ]
    found = growth_effect_imputation(make_growth(spark, rows)).collect()
    assert len(found) == 16
    for r in found:
        assert None not in (r.mbns_cp, r.mbns_pp, r.mbsgavol)
        assert r.mbns_cp == r.mbns_pp + r.mbsgavol + r.mbsgaasp + r.mbsgafx
        assert abs(r.mbsgavol) <= 10 * max(abs(r.mbns_cp), abs(r.mbns_pp), 1_000_000)
