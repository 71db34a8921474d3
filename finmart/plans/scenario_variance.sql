-- Actual net sales and margin of reported P&L lines against budget and latest estimates,
-- per month, company, currency flag and currency.
WITH kept AS (
    SELECT * FROM pnl_lines
    WHERE version IN ('', 'BNY', 'E03', 'E05', 'E09')
      AND multi_pack_flag IN ('', '0', '3', '8', '9')
      AND inter_company_flag IN ('', '0', '3', '8')
      AND (currency_flag || currency) <> 'LCUSD'
),
t AS (
    SELECT
        calendar_month_year AS "CALYEARMONTH", company_code AS "COMP_CODE",
        currency_flag AS "CURRENCY_FLAG", currency AS "CURRENCY",
        CASE WHEN count(*) FILTER (WHERE version = '') > 0 THEN CAST(coalesce(sum(net_sales) FILTER (WHERE version = ''), 0) AS DECIMAL(38,4)) END AS actual_net_sales,
        CASE WHEN count(*) FILTER (WHERE version = 'BNY') > 0 THEN CAST(coalesce(sum(net_sales) FILTER (WHERE version = 'BNY'), 0) AS DECIMAL(38,4)) END AS budget_net_sales,
        CASE WHEN count(*) FILTER (WHERE version = 'E03') > 0 THEN CAST(coalesce(sum(net_sales) FILTER (WHERE version = 'E03'), 0) AS DECIMAL(38,4)) END AS mar_le_net_sales,
        CASE WHEN count(*) FILTER (WHERE version = 'E05') > 0 THEN CAST(coalesce(sum(net_sales) FILTER (WHERE version = 'E05'), 0) AS DECIMAL(38,4)) END AS may_le_net_sales,
        CASE WHEN count(*) FILTER (WHERE version = 'E09') > 0 THEN CAST(coalesce(sum(net_sales) FILTER (WHERE version = 'E09'), 0) AS DECIMAL(38,4)) END AS sep_le_net_sales,
        CASE WHEN count(*) FILTER (WHERE version = '') > 0 THEN CAST(coalesce(sum(margin) FILTER (WHERE version = ''), 0) AS DECIMAL(38,4)) END AS actual_margin,
        CASE WHEN count(*) FILTER (WHERE version = 'BNY') > 0 THEN CAST(coalesce(sum(margin) FILTER (WHERE version = 'BNY'), 0) AS DECIMAL(38,4)) END AS budget_margin
    FROM kept
    GROUP BY ALL
)
SELECT *,
    CAST(actual_net_sales - budget_net_sales AS DECIMAL(38,4)) AS net_sales_vs_budget,
    CAST(actual_net_sales - mar_le_net_sales AS DECIMAL(38,4)) AS net_sales_vs_mar_le,
    CAST(actual_net_sales - may_le_net_sales AS DECIMAL(38,4)) AS net_sales_vs_may_le,
    CAST(actual_net_sales - sep_le_net_sales AS DECIMAL(38,4)) AS net_sales_vs_sep_le,
    CAST(actual_margin - budget_margin AS DECIMAL(38,4)) AS margin_vs_budget
FROM t
