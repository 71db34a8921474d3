-- Growth effects summed over 17 raw dimensions, then labelled from the company
-- master and from distinct (code, text) pairs of the material master.
WITH grouped AS (
    SELECT
        calyear AS "YEAR", calmonth2 AS "MONTH", calquart1 AS "QUARTER",
        calmonth AS "CALYEARMONTH", calquarter AS "CALYEARQTR",
        CAST(NULL AS VARCHAR) AS "CURRENCY_FLAG", currency AS "CURRENCY", vtype AS "VALUE_TYPE",
        mb_pvcp AS raw_version, comp_code AS "COMP_CODE", cdc_ent AS "CDC_ENT", mbbusseg AS "BUSINESS_SEGMENT",
        zcategry AS "CATEGORY", zsubcats AS "SUB_CATEGORY", zbreqty AS "BRAND", zsubbr AS "SUB_BRAND",
        mbcluster AS "MBCLUSTER",
        sum(mbsgavol) AS vol, sum(mbsgaasp) AS spi, sum(mbsgafx) AS fx,
        sum(mbns_cp) AS ns_cp, sum(mbns_pp) AS ns_pp,
        sum(CASE WHEN mbcluster = 'ACQUISITION' THEN mbsgavol END) AS vol_acq,
        sum(CASE WHEN mbcluster = 'DISPOSITION' THEN mbsgavol END) AS vol_dis,
        sum(CASE WHEN mbcluster = 'DISPOSITION' THEN mbnspi + mbconspi + mbcusspi END) AS spi_dis,
        sum(CASE WHEN mbcluster = 'DISPOSITION' THEN mbsgafx END) AS fx_dis,
        sum(mbnspi) AS nspi, sum(mbconspi) AS con_spi, sum(mbcusspi) AS cus_spi
    FROM growth_lines
    GROUP BY ALL
),
cat AS (SELECT DISTINCT zcategry AS code, zcategry_desc AS txt FROM material_sales),
subcat AS (SELECT DISTINCT zsubcats AS code, zsubcats_desc AS txt FROM material_sales),
brand AS (SELECT DISTINCT zbreqty AS code, zbreqty_desc AS txt FROM material_sales),
subbrand AS (SELECT DISTINCT zsubbr AS code, zsubbr_desc AS txt FROM material_sales)
SELECT
    g."YEAR", g."MONTH", g."QUARTER", g."CALYEARMONTH", g."CALYEARQTR", g."CURRENCY_FLAG", g."CURRENCY", g."VALUE_TYPE",
    CASE g.raw_version WHEN '' THEN 'Actual' WHEN 'BNY' THEN 'Budget' WHEN 'E03' THEN 'Mar LE'
                       WHEN 'E05' THEN 'May LE' WHEN 'E09' THEN 'Sep LE' ELSE g.raw_version END AS "VERSION",
    g."COMP_CODE", g."CDC_ENT", g."BUSINESS_SEGMENT",
    c.g_gdivrep_desc AS "DIVISION", c.divrep_desc AS "REP_DIVISION", c.company AS "REGION_ABBR",
    c.company_desc AS "REGION", c.country AS "COUNTRY_ABBR", c.country_desc AS "COUNTRY",
    c.cdc_ent_desc AS "SUBSIDIARY",
    g."CATEGORY", g."SUB_CATEGORY", g."BRAND", g."SUB_BRAND",
    cat.txt AS "CATEGORY_DESC", subcat.txt AS "SUB_CATEGORY_DESC", brand.txt AS "BRAND_DESC", subbrand.txt AS "SUB_BRAND_DESC",
    g."MBCLUSTER",
    CAST(coalesce(g.vol, 0) AS DECIMAL(38,4)) AS "BASE_VOLUME",
    CAST(coalesce(g.vol, 0) AS DECIMAL(38,4)) AS "ALL_IN_VOLUME",
    CAST(coalesce(g.spi, 0) AS DECIMAL(38,4)) AS "SPI",
    CAST(coalesce(g.fx, 0) AS DECIMAL(38,4)) AS "FX",
    CAST(coalesce(g.ns_cp, 0) AS DECIMAL(38,4)) AS "NET_SALES_CP",
    CAST(coalesce(g.ns_pp, 0) AS DECIMAL(38,4)) AS "NET_SALES_PP",
    CAST(coalesce(g.vol_acq, 0) AS DECIMAL(38,4)) AS "VOL_ACQ",
    CAST(coalesce(g.vol_dis, 0) AS DECIMAL(38,4)) AS "VOL_DIS",
    CAST(coalesce(g.spi_dis, 0) AS DECIMAL(38,4)) AS "SPI_DISPOSITION",
    CAST(coalesce(g.fx_dis, 0) AS DECIMAL(38,4)) AS "FX_DISPOSITION",
    CAST(coalesce(g.nspi, 0) AS DECIMAL(38,4)) AS "NSPI",
    CAST(coalesce(g.con_spi, 0) AS DECIMAL(38,4)) AS "CON_SPI",
    CAST(coalesce(g.cus_spi, 0) AS DECIMAL(38,4)) AS "CUS_SPI"
FROM grouped g
LEFT JOIN company_codes c ON g."COMP_CODE" = c.comp_code
LEFT JOIN cat ON g."CATEGORY" = cat.code
LEFT JOIN subcat ON g."SUB_CATEGORY" = subcat.code
LEFT JOIN brand ON g."BRAND" = brand.code
LEFT JOIN subbrand ON g."SUB_BRAND" = subbrand.code
