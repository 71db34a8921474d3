-- Net sales of each source against the reporting table by branch, period, currency and version.
WITH mart AS (
{{_mart_rows}}
),
src AS (
    SELECT 'PNL' AS branch, calendar_month_year AS "CALYEARMONTH", currency AS "CURRENCY",
           CASE version WHEN '' THEN 'Actual' WHEN 'BNY' THEN 'Budget' WHEN 'E03' THEN 'Mar LE'
                        WHEN 'E05' THEN 'May LE' WHEN 'E09' THEN 'Sep LE' ELSE version END AS "VERSION",
           coalesce(sum(net_sales), 0) AS total
    FROM pnl_lines
    WHERE version IN ('', 'BNY', 'E03', 'E05', 'E09')
      AND multi_pack_flag IN ('', '0', '3', '8', '9')
      AND inter_company_flag IN ('', '0', '3', '8')
      AND (currency_flag || currency) <> 'LCUSD'
    GROUP BY ALL
    UNION ALL
    SELECT 'GROWTH', calmonth, currency,
           CASE mb_pvcp WHEN '' THEN 'Actual' WHEN 'BNY' THEN 'Budget' WHEN 'E03' THEN 'Mar LE'
                        WHEN 'E05' THEN 'May LE' WHEN 'E09' THEN 'Sep LE' ELSE mb_pvcp END,
           coalesce(sum(mbns_cp), 0)
    FROM growth_lines
    GROUP BY ALL
),
tgt AS (
    SELECT 'PNL' AS branch, "CALYEARMONTH", "CURRENCY", "VERSION", coalesce(sum("NET_SALES"), 0) AS total
    FROM mart WHERE "CURRENCY_FLAG" IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'GROWTH', "CALYEARMONTH", "CURRENCY", "VERSION", coalesce(sum("NET_SALES_CP"), 0)
    FROM mart WHERE "CURRENCY_FLAG" IS NULL GROUP BY ALL
)
SELECT
    coalesce(s.branch, t.branch) AS branch,
    coalesce(s."CALYEARMONTH", t."CALYEARMONTH") AS "CALYEARMONTH",
    coalesce(s."CURRENCY", t."CURRENCY") AS "CURRENCY",
    coalesce(s."VERSION", t."VERSION") AS "VERSION",
    CAST(coalesce(s.total, 0) AS DECIMAL(38,4)) AS source_total,
    CAST(coalesce(t.total, 0) AS DECIMAL(38,4)) AS mart_total,
    CAST(coalesce(t.total, 0) - coalesce(s.total, 0) AS DECIMAL(38,4)) AS difference
FROM src s FULL OUTER JOIN tgt t
  ON s.branch = t.branch
 AND s."CALYEARMONTH" IS NOT DISTINCT FROM t."CALYEARMONTH"
 AND s."CURRENCY" IS NOT DISTINCT FROM t."CURRENCY"
 AND s."VERSION" IS NOT DISTINCT FROM t."VERSION"
