-- Record ids that occur more than once in either fact table.
SELECT 'pnl_lines' AS table_name, record_id, count(*) AS copies FROM pnl_lines GROUP BY record_id HAVING count(*) > 1
UNION ALL
SELECT 'growth_lines', recordid, count(*) FROM growth_lines GROUP BY recordid HAVING count(*) > 1
