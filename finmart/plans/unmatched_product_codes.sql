-- Growth product codes of each level absent from that level of the material master.
WITH g AS (
    SELECT 'CATEGORY' AS level, zcategry AS code FROM growth_lines
    UNION ALL SELECT 'SUB_CATEGORY', zsubcats FROM growth_lines
    UNION ALL SELECT 'BRAND', zbreqty FROM growth_lines
    UNION ALL SELECT 'SUB_BRAND', zsubbr FROM growth_lines
),
m AS (
    SELECT 'CATEGORY' AS level, zcategry AS code FROM material_sales
    UNION ALL SELECT 'SUB_CATEGORY', zsubcats FROM material_sales
    UNION ALL SELECT 'BRAND', zbreqty FROM material_sales
    UNION ALL SELECT 'SUB_BRAND', zsubbr FROM material_sales
)
SELECT level, code, count(*) AS n_rows
FROM g
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.level = g.level AND m.code = g.code)
GROUP BY level, code
