-- Lifetime of each material over actual group-currency P&L lines kept for reporting.
SELECT
    material AS "Material",
    min(calendar_month_year) AS first_period,
    max(calendar_month_year) AS last_period,
    CAST(count(DISTINCT calendar_month_year) AS INTEGER) AS active_months,
    CAST(count(DISTINCT company_code) AS INTEGER) AS companies,
    CAST(coalesce(sum(net_sales), 0) AS DECIMAL(38,4)) AS net_sales,
    CAST(coalesce(sum(tons), 0) AS DECIMAL(38,4)) AS tons
FROM pnl_lines
WHERE version = ''
  AND currency_flag = 'GC'
  AND multi_pack_flag IN ('', '0', '3', '8', '9')
  AND inter_company_flag IN ('', '0', '3', '8')
  AND (currency_flag || currency) <> 'LCUSD'
  AND material IS NOT NULL AND trim(material) <> ''
GROUP BY material
