-- Master codes with more than one lookup row: product codes with several distinct
-- texts (NULL is one text) and company codes with several master rows.
WITH pairs AS (
    SELECT DISTINCT 'CATEGORY' AS level, zcategry AS code, zcategry_desc AS txt FROM material_sales
    UNION ALL SELECT DISTINCT 'SUB_CATEGORY', zsubcats, zsubcats_desc FROM material_sales
    UNION ALL SELECT DISTINCT 'BRAND', zbreqty, zbreqty_desc FROM material_sales
    UNION ALL SELECT DISTINCT 'SUB_BRAND', zsubbr, zsubbr_desc FROM material_sales
)
SELECT level, code, count(*) AS n_matches FROM pairs WHERE code IS NOT NULL GROUP BY level, code HAVING count(*) > 1
UNION ALL
SELECT 'company', comp_code, count(*) FROM company_codes WHERE comp_code IS NOT NULL GROUP BY comp_code HAVING count(*) > 1
