-- P&L records per company and month by what becomes of them, with surplus copies
-- and the actual net sales in group currency of those that are reported.
WITH records AS (
    SELECT company_code, calendar_month_year, version, currency_flag, net_sales, copies,
        CASE WHEN version IS NULL OR multi_pack_flag IS NULL OR inter_company_flag IS NULL
                  OR currency_flag IS NULL OR currency IS NULL THEN 'quarantined'
             WHEN version IN ('', 'BNY', 'E03', 'E05', 'E09')
                  AND multi_pack_flag IN ('', '0', '3', '8', '9')
                  AND inter_company_flag IN ('', '0', '3', '8')
                  AND currency_flag || currency <> 'LCUSD' THEN 'reported'
             ELSE 'excluded' END AS outcome
    FROM (SELECT *, count(*) OVER (PARTITION BY record_id) AS copies,
                 row_number() OVER (PARTITION BY record_id) AS place
          FROM pnl_lines)
    WHERE place = 1
)
SELECT
    company_code AS "COMP_CODE",
    calendar_month_year AS "CALYEARMONTH",
    count(*) FILTER (outcome = 'reported') AS n_reported,
    count(*) FILTER (outcome = 'excluded') AS n_excluded,
    count(*) FILTER (outcome = 'quarantined') AS n_quarantined,
    CAST(sum(copies - 1) AS BIGINT) AS n_surplus,
    CAST(coalesce(sum(net_sales) FILTER (outcome = 'reported' AND version = '' AND currency_flag = 'GC'), 0) AS DECIMAL(38,4)) AS net_sales
FROM records
GROUP BY ALL
