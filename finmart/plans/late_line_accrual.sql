-- Known net sales of closed months as of 2024-01-01, and their expected growth through late lines.
WITH known AS (
  SELECT company_code, calendar_month_year AS period, net_sales,
    date_diff('month', strptime(calendar_month_year, '%Y%m'), TIMESTAMP '2023-12-01') AS period_age,
    greatest(1, date_diff('month', strptime(calendar_month_year, '%Y%m'), date_trunc('month', load_time AT TIME ZONE 'UTC'))) AS line_age
  FROM pnl_lines
  WHERE version = '' AND currency_flag = 'GC' AND currency IS NOT NULL
    AND multi_pack_flag IN ('', '0', '3', '8', '9') AND inter_company_flag IN ('', '0', '3', '8')
    AND load_time < TIMESTAMPTZ '2024-01-01 00:00:00+00' AND calendar_month_year <= '202311'
), factors AS (
  SELECT a AS age, CASE WHEN later > 0 AND sooner > 0 THEN later / sooner ELSE 1 END AS factor
  FROM (
    SELECT a, sum(net_sales) FILTER (line_age <= a + 1)::DOUBLE AS later, sum(net_sales) FILTER (line_age <= a)::DOUBLE AS sooner
    FROM known JOIN range(1, 200) r(a) ON period_age > a GROUP BY a)
)
SELECT company_code AS COMP_CODE, period AS CALYEARMONTH, coalesce(sum(net_sales), 0) AS net_sales_known,
  round(coalesce(sum(net_sales), 0)::DOUBLE
    * (coalesce((SELECT product(factor) FROM factors WHERE age >= any_value(known.period_age)), 1) - 1), 2) AS accrual
FROM known GROUP BY company_code, period
