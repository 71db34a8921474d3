-- Net sales, margin and commercial investment of reported P&L lines
-- by month, company, currency flag, currency and scenario label.
SELECT
    calendar_month_year AS "CALYEARMONTH",
    company_code AS "COMP_CODE",
    currency_flag AS "CURRENCY_FLAG",
    currency AS "CURRENCY",
    CASE version WHEN '' THEN 'Actual' WHEN 'BNY' THEN 'Budget' WHEN 'E03' THEN 'Mar LE'
                 WHEN 'E05' THEN 'May LE' WHEN 'E09' THEN 'Sep LE' ELSE version END AS "VERSION",
    CAST(coalesce(sum(net_sales), 0) AS DECIMAL(38,4)) AS "NET_SALES",
    CAST(coalesce(sum(margin), 0) AS DECIMAL(38,4)) AS "MARGIN",
    CAST(coalesce(sum(gross_to_net), 0) + coalesce(sum(media), 0)
         + coalesce(sum(contest_and_offers_premiums_and_on_packs), 0)
         + coalesce(sum(consumer_promotion), 0) AS DECIMAL(38,4)) AS "COMMERCIAL_INVESTMENT"
FROM pnl_lines
WHERE version IN ('', 'BNY', 'E03', 'E05', 'E09')
  AND multi_pack_flag IN ('', '0', '3', '8', '9')
  AND inter_company_flag IN ('', '0', '3', '8')
  AND (currency_flag || currency) <> 'LCUSD'
GROUP BY ALL
