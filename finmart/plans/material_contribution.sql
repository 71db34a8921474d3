-- Yearly contribution of each material after its own and its share of sub-brand advertising.
WITH parts AS (
    SELECT calendar_year AS y, sub_brand AS b, nullif(material, '') AS m, coalesce(sum(net_sales), 0) AS ns,
        coalesce(sum(margin), 0) AS mg, coalesce(sum(total_advertising), 0) AS adv
    FROM pnl_lines
    WHERE version = '' AND currency_flag = 'GC' AND currency IS NOT NULL
      AND multi_pack_flag IN ('', '0', '3', '8', '9') AND inter_company_flag IN ('', '0', '3', '8')
    GROUP BY ALL
),
shared AS (
    SELECT *,
        CAST(sum(adv) FILTER (WHERE m IS NULL) OVER (PARTITION BY y, b) AS DOUBLE) AS pool,
        CAST(sum(ns) FILTER (WHERE m IS NOT NULL AND ns > 0) OVER (PARTITION BY y, b) AS DOUBLE) AS base
    FROM parts
),
received AS (
    SELECT y, m, sum(ns) AS ns, sum(mg) AS mg, sum(adv) AS adv,
        coalesce(sum(CASE WHEN m IS NULL AND base > 0 THEN -pool
                          WHEN m IS NOT NULL AND ns > 0 THEN pool * CAST(ns AS DOUBLE) / base END), 0) AS got
    FROM shared GROUP BY y, m
)
SELECT y AS "YEAR", m AS "Material", CAST(ns AS DECIMAL(38,4)) AS net_sales, CAST(mg AS DECIMAL(38,4)) AS margin,
    CAST(adv AS DECIMAL(38,4)) AS own_advertising, round(got, 4) AS shared_advertising,
    round(CAST(mg - adv AS DOUBLE) - got, 4) AS contribution
FROM received
