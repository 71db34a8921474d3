-- For each growth line the name of the latest month up to its own, else of the earliest later one.
WITH votes AS (
  SELECT 'country' AS kind, company_code AS code, calendar_month_year AS month, rtrim(country_description, ' ') AS name FROM pnl_lines
  UNION ALL
  SELECT 'brand', sub_brand, calendar_month_year, rtrim(sub_brand_description, ' ') FROM pnl_lines
), counted AS (
  SELECT kind, code, month, name, count(*) AS n FROM votes WHERE code IS NOT NULL AND name <> '' GROUP BY ALL
), monthly AS (
  SELECT kind, code, month, name FROM counted
  QUALIFY row_number() OVER (PARTITION BY kind, code, month ORDER BY n DESC, encode(name)) = 1
), wanted AS (
  SELECT DISTINCT 'country' AS kind, comp_code AS code, calmonth FROM growth_lines
  UNION
  SELECT DISTINCT 'brand', zsubbr, calmonth FROM growth_lines
), named AS (
  SELECT w.kind, w.code, w.calmonth, m.name FROM wanted w JOIN monthly m ON m.kind = w.kind AND m.code = w.code
  QUALIFY row_number() OVER (
    PARTITION BY w.kind, w.code, w.calmonth
    ORDER BY m.month > w.calmonth, CASE WHEN m.month > w.calmonth THEN m.month END, m.month DESC) = 1
)
SELECT g.calyear AS YEAR, c.name AS COUNTRY, b.name AS SUB_BRAND_DESC, count(*) AS n_rows,
  coalesce(sum(g.mbns_cp), 0) AS net_sales_cp, coalesce(sum(g.mbns_pp), 0) AS net_sales_pp
FROM growth_lines g
LEFT JOIN named c ON c.kind = 'country' AND c.code = g.comp_code AND c.calmonth = g.calmonth
LEFT JOIN named b ON b.kind = 'brand' AND b.code = g.zsubbr AND b.calmonth = g.calmonth
WHERE g.mb_pvcp = '' AND g.currency = 'USD'
GROUP BY ALL
