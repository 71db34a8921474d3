-- Actual USD net sales of the P&L against current-period growth net sales, per company and month.
WITH p AS (
    SELECT company_code, calendar_month_year AS period, coalesce(sum(net_sales), 0) AS amount
    FROM pnl_lines
    WHERE version = '' AND currency_flag = 'GC'
      AND multi_pack_flag IN ('', '0', '3', '8', '9')
      AND inter_company_flag IN ('', '0', '3', '8')
      AND (currency_flag || currency) <> 'LCUSD'
    GROUP BY ALL
),
g AS (
    SELECT comp_code AS company_code, calmonth AS period, coalesce(sum(mbns_cp), 0) AS amount
    FROM growth_lines
    WHERE mb_pvcp = '' AND currency = 'USD'
    GROUP BY ALL
)
SELECT
    coalesce(p.company_code, g.company_code) AS company_code,
    coalesce(p.period, g.period) AS period,
    CAST(coalesce(p.amount, 0) AS DECIMAL(38,4)) AS pnl_net_sales,
    CAST(coalesce(g.amount, 0) AS DECIMAL(38,4)) AS growth_net_sales_cp,
    CAST(coalesce(p.amount, 0) - coalesce(g.amount, 0) AS DECIMAL(38,4)) AS difference
FROM p FULL OUTER JOIN g
  ON p.company_code IS NOT DISTINCT FROM g.company_code AND p.period IS NOT DISTINCT FROM g.period
