-- P&L and growth net sales side by side per division and year of the reporting table.
WITH mart AS (
{{_mart_rows}}
)
SELECT
    "DIVISION", "YEAR",
    CAST(coalesce(sum("NET_SALES"), 0) AS DECIMAL(38,4)) AS pnl_net_sales,
    CAST(coalesce(sum("NET_SALES_CP"), 0) AS DECIMAL(38,4)) AS growth_net_sales_cp,
    count(*) AS mart_rows,
    count(*) FILTER (WHERE "CURRENCY_FLAG" IS NOT NULL) AS pnl_rows
FROM mart
GROUP BY ALL
