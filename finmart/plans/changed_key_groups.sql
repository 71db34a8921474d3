-- Load-key groups of the reporting table touched by source rows loaded at or after 2024-01-01 UTC.
WITH touched AS (
    SELECT calendar_month_year AS "CALYEARMONTH", currency_flag AS "CURRENCY_FLAG", value_type AS "VALUE_TYPE",
           CASE version WHEN '' THEN 'Actual' WHEN 'BNY' THEN 'Budget' WHEN 'E03' THEN 'Mar LE'
                        WHEN 'E05' THEN 'May LE' WHEN 'E09' THEN 'Sep LE' ELSE version END AS "VERSION",
           company_code AS "COMP_CODE", business_segment_profit_center AS "PROFIT_CENTER",
           CAST(NULL AS VARCHAR) AS "BUSINESS_SEGMENT", sub_brand AS "SUB_BRAND", CAST(NULL AS VARCHAR) AS "MBCLUSTER",
           material AS "Material", variant AS "Variant",
           cust_hier_lvl_1 AS "CUST_HIER_LVL_1", cust_hier_lvl_2 AS "CUST_HIER_LVL_2", cust_hier_lvl_3 AS "CUST_HIER_LVL_3",
           cust_hier_lvl_4 AS "CUST_HIER_LVL_4", cust_hier_lvl_5 AS "CUST_HIER_LVL_5"
    FROM pnl_lines
    WHERE version IN ('', 'BNY', 'E03', 'E05', 'E09')
      AND multi_pack_flag IN ('', '0', '3', '8', '9')
      AND inter_company_flag IN ('', '0', '3', '8')
      AND (currency_flag || currency) <> 'LCUSD'
      AND load_time >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
    UNION ALL
    SELECT calmonth, CAST(NULL AS VARCHAR), vtype,
           CASE mb_pvcp WHEN '' THEN 'Actual' WHEN 'BNY' THEN 'Budget' WHEN 'E03' THEN 'Mar LE'
                        WHEN 'E05' THEN 'May LE' WHEN 'E09' THEN 'Sep LE' ELSE mb_pvcp END,
           comp_code, CAST(NULL AS VARCHAR), mbbusseg, zsubbr, mbcluster,
           CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR),
           CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR)
    FROM growth_lines
    WHERE load_ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
)
SELECT *, count(*) AS new_rows FROM touched GROUP BY ALL
