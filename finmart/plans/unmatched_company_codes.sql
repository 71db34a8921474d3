-- Growth company codes absent from the company master (NULL codes never match).
SELECT comp_code AS "COMP_CODE", count(*) AS n_rows, CAST(coalesce(sum(mbns_cp), 0) AS DECIMAL(38,4)) AS net_sales_cp
FROM growth_lines g
WHERE NOT EXISTS (SELECT 1 FROM company_codes c WHERE c.comp_code = g.comp_code)
GROUP BY comp_code
