-- Distinct (code, description) pairs of the four product levels of the material master.
SELECT DISTINCT 'CATEGORY' AS level, zcategry AS code, zcategry_desc AS description FROM material_sales
UNION ALL
SELECT DISTINCT 'SUB_CATEGORY', zsubcats, zsubcats_desc FROM material_sales
UNION ALL
SELECT DISTINCT 'BRAND', zbreqty, zbreqty_desc FROM material_sales
UNION ALL
SELECT DISTINCT 'SUB_BRAND', zsubbr, zsubbr_desc FROM material_sales
