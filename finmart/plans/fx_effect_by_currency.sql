-- Currency effect of actual growth records per currency and year, and its share of prior-period net sales.
WITH t AS (
    SELECT currency AS "CURRENCY", calyear AS "CALYEAR",
           CAST(coalesce(sum(mbsgafx), 0) AS DECIMAL(38,4)) AS fx_effect,
           CAST(coalesce(sum(mbns_pp), 0) AS DECIMAL(38,4)) AS net_sales_pp
    FROM growth_lines
    WHERE mb_pvcp = ''
    GROUP BY ALL
)
SELECT *, CASE WHEN net_sales_pp <> 0 THEN CAST(fx_effect AS DOUBLE) / CAST(net_sales_pp AS DOUBLE) END AS fx_pct
FROM t
