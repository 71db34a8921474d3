-- Actual net sales in group currency per company and month, as known after every month of loading.
WITH changes AS (
    SELECT company_code AS "COMP_CODE", calendar_month_year AS "CALYEARMONTH",
        strftime(load_time AT TIME ZONE 'UTC', '%Y%m') AS "LOAD_MONTH",
        count(*) AS n_lines, coalesce(sum(net_sales), 0) AS change
    FROM pnl_lines
    WHERE version = '' AND currency_flag = 'GC' AND currency IS NOT NULL
      AND multi_pack_flag IN ('', '0', '3', '8', '9') AND inter_company_flag IN ('', '0', '3', '8')
    GROUP BY ALL
),
known AS (
    SELECT a."COMP_CODE", a."CALYEARMONTH", a."LOAD_MONTH", a.n_lines, a.change, sum(b.change) AS known,
        min(b."LOAD_MONTH") AS first_month
    FROM changes a JOIN changes b
      ON a."COMP_CODE" = b."COMP_CODE" AND a."CALYEARMONTH" = b."CALYEARMONTH" AND b."LOAD_MONTH" <= a."LOAD_MONTH"
    GROUP BY ALL
)
SELECT k."COMP_CODE", k."CALYEARMONTH", k."LOAD_MONTH", k.n_lines,
    CAST(k.change AS DECIMAL(38,4)) AS net_sales_change, CAST(k.known AS DECIMAL(38,4)) AS net_sales_known,
    CAST(k.known - f.change AS DECIMAL(38,4)) AS restated
FROM known k JOIN changes f
  ON f."COMP_CODE" = k."COMP_CODE" AND f."CALYEARMONTH" = k."CALYEARMONTH" AND f."LOAD_MONTH" = k.first_month
