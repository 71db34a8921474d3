-- Each category's change in net sales on the year before by volume, price, mix and product range.
WITH kept AS (
    SELECT CAST(calendar_year AS INT) AS y, calendar_month AS mon, material AS m, net_sales, tons,
        CASE WHEN category IS NULL OR category IN ('', 'NULL') THEN 'Other' ELSE category END AS c
    FROM pnl_lines
    WHERE version = '' AND currency_flag = 'GC' AND currency IS NOT NULL
      AND multi_pack_flag IN ('', '0', '3', '8', '9') AND inter_company_flag IN ('', '0', '3', '8')
      AND regexp_full_match(calendar_year, '[0-9]{4}')
),
years AS (
    SELECT y, max(mon) AS reached FROM kept WHERE y - 1 IN (SELECT y FROM kept) GROUP BY y
),
materials AS (
    SELECT years.y, c, m,
        coalesce(sum(net_sales) FILTER (WHERE kept.y < years.y), 0) AS s0, coalesce(sum(net_sales) FILTER (WHERE kept.y = years.y), 0) AS s1,
        coalesce(sum(tons) FILTER (WHERE kept.y < years.y), 0) AS v0, coalesce(sum(tons) FILTER (WHERE kept.y = years.y), 0) AS v1,
        count(*) FILTER (WHERE kept.y < years.y) AS n0, count(*) FILTER (WHERE kept.y = years.y) AS n1
    FROM years JOIN kept ON kept.y = years.y OR (kept.y = years.y - 1 AND kept.mon <= years.reached)
    GROUP BY ALL
),
kinds AS (
    SELECT *, CASE WHEN m IS NULL OR m = '' THEN 'other' WHEN v0 > 0 AND v1 > 0 THEN 'regular'
                   WHEN n0 = 0 THEN 'new' WHEN n1 = 0 THEN 'dropped' ELSE 'other' END AS kind
    FROM materials
),
totals AS (
    SELECT y, c, sum(s0) AS pp, sum(s1) AS cp,
        CAST(sum(s0) FILTER (WHERE kind = 'regular') AS DOUBLE) AS a0, CAST(sum(s1) FILTER (WHERE kind = 'regular') AS DOUBLE) AS a1,
        CAST(sum(v0) FILTER (WHERE kind = 'regular') AS DOUBLE) AS b0, CAST(sum(v1) FILTER (WHERE kind = 'regular') AS DOUBLE) AS b1,
        sum(CAST(v1 AS DOUBLE) * CAST(s0 AS DOUBLE) / CAST(v0 AS DOUBLE)) FILTER (WHERE kind = 'regular') AS w,
        sum(s1) FILTER (WHERE kind = 'new') AS gained, sum(-s0) FILTER (WHERE kind = 'dropped') AS lost,
        sum(s1 - s0) FILTER (WHERE kind = 'other') AS rest
    FROM kinds GROUP BY y, c
)
SELECT printf('%04d', y) AS "YEAR", c AS "CATEGORY", CAST(pp AS DECIMAL(38,4)) AS net_sales_pp, CAST(cp AS DECIMAL(38,4)) AS net_sales_cp,
    coalesce(round((b1 - b0) * a0 / b0, 4), 0) AS volume_effect, coalesce(round(a1 - w, 4), 0) AS price_effect,
    coalesce(round(w - b1 * a0 / b0, 4), 0) AS mix_effect, CAST(coalesce(gained, 0) AS DECIMAL(38,4)) AS new_materials,
    CAST(coalesce(lost, 0) AS DECIMAL(38,4)) AS dropped_materials, CAST(coalesce(rest, 0) AS DECIMAL(38,4)) AS other_change
FROM totals
