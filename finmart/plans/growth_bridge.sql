-- Net sales bridge of actual growth records per company, year and currency.
SELECT
    comp_code AS "COMP_CODE", calyear AS "CALYEAR", currency AS "CURRENCY",
    CAST(coalesce(sum(mbns_pp), 0) AS DECIMAL(38,4)) AS net_sales_pp,
    CAST(coalesce(sum(mbsgavol), 0) AS DECIMAL(38,4)) AS volume_effect,
    CAST(coalesce(sum(mbsgaasp), 0) AS DECIMAL(38,4)) AS price_effect,
    CAST(coalesce(sum(mbsgafx), 0) AS DECIMAL(38,4)) AS fx_effect,
    CAST(coalesce(sum(mbns_cp), 0) AS DECIMAL(38,4)) AS net_sales_cp,
    CAST(coalesce(sum(mbns_cp), 0) - coalesce(sum(mbns_pp), 0) - coalesce(sum(mbsgavol), 0)
         - coalesce(sum(mbsgaasp), 0) - coalesce(sum(mbsgafx), 0) AS DECIMAL(38,4)) AS unexplained
FROM growth_lines
WHERE mb_pvcp = ''
GROUP BY ALL
