-- Acquisition and disposal effects of actual growth records per company and year.
SELECT
    comp_code AS "COMP_CODE", calyear AS "CALYEAR",
    CAST(coalesce(sum(mbsgavol), 0) AS DECIMAL(38,4)) AS total_volume,
    CAST(coalesce(sum(CASE WHEN mbcluster = 'ACQUISITION' THEN mbsgavol END), 0) AS DECIMAL(38,4)) AS vol_acq,
    CAST(coalesce(sum(CASE WHEN mbcluster = 'DISPOSITION' THEN mbsgavol END), 0) AS DECIMAL(38,4)) AS vol_dis,
    CAST(coalesce(sum(CASE WHEN mbcluster = 'DISPOSITION' THEN mbnspi + mbconspi + mbcusspi END), 0) AS DECIMAL(38,4)) AS spi_disposition,
    CAST(coalesce(sum(CASE WHEN mbcluster = 'DISPOSITION' THEN mbsgafx END), 0) AS DECIMAL(38,4)) AS fx_disposition,
    count(*) FILTER (WHERE mbcluster NOT IN ('ACQUISITION', 'DISPOSITION')
                       AND upper(trim(mbcluster)) IN ('ACQUISITION', 'DISPOSITION')) AS near_miss_rows
FROM growth_lines
WHERE mb_pvcp = ''
GROUP BY ALL
