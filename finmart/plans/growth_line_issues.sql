-- One row per growth record and validation issue.
SELECT recordid AS "RECORDID", load_ts AS "LOAD_TS", 'company_null' AS issue FROM growth_lines WHERE comp_code IS NULL
UNION ALL
SELECT recordid, load_ts, 'company_unknown' FROM growth_lines g
WHERE comp_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM company_codes c WHERE c.comp_code = g.comp_code)
UNION ALL
SELECT recordid, load_ts, 'product_unassigned' FROM growth_lines
WHERE coalesce(zcategry, '') IN ('', 'NULL') OR coalesce(zsubcats, '') IN ('', 'NULL')
   OR coalesce(zbreqty, '') IN ('', 'NULL') OR coalesce(zsubbr, '') IN ('', 'NULL')
UNION ALL
SELECT recordid, load_ts, 'measure_null' FROM growth_lines
WHERE mbsgavol IS NULL OR mbsgaasp IS NULL OR mbsgafx IS NULL OR mbns_cp IS NULL
   OR mbns_pp IS NULL OR mbnspi IS NULL OR mbconspi IS NULL OR mbcusspi IS NULL
