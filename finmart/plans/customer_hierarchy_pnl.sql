-- Net sales, trade terms and margin of every node of the customer hierarchy per year.
WITH kept AS (
    SELECT * FROM pnl_lines
    WHERE version = '' AND currency_flag = 'GC' AND currency IS NOT NULL
      AND multi_pack_flag IN ('', '0', '3', '8', '9') AND inter_company_flag IN ('', '0', '3', '8')
),
nodes AS (
    SELECT calendar_year AS "YEAR", 0 AS level,
        CAST(NULL AS VARCHAR) AS "CUST_HIER_LVL_1", CAST(NULL AS VARCHAR) AS "CUST_HIER_LVL_2", CAST(NULL AS VARCHAR) AS "CUST_HIER_LVL_3", CAST(NULL AS VARCHAR) AS "CUST_HIER_LVL_4", CAST(NULL AS VARCHAR) AS "CUST_HIER_LVL_5",
        coalesce(sum(gross_sales_net), 0) AS gs, coalesce(sum(gross_to_net), 0) AS gtn,
        coalesce(sum(net_sales), 0) AS ns, coalesce(sum(margin), 0) AS mg,
        NULL AS parent
    FROM kept GROUP BY calendar_year
    UNION ALL
    SELECT calendar_year AS "YEAR", 1 AS level,
        cust_hier_lvl_1 AS "CUST_HIER_LVL_1", CAST(NULL AS VARCHAR) AS "CUST_HIER_LVL_2", CAST(NULL AS VARCHAR) AS "CUST_HIER_LVL_3", CAST(NULL AS VARCHAR) AS "CUST_HIER_LVL_4", CAST(NULL AS VARCHAR) AS "CUST_HIER_LVL_5",
        coalesce(sum(gross_sales_net), 0) AS gs, coalesce(sum(gross_to_net), 0) AS gtn,
        coalesce(sum(net_sales), 0) AS ns, coalesce(sum(margin), 0) AS mg,
        sum(coalesce(sum(net_sales), 0)) OVER (PARTITION BY calendar_year) AS parent
    FROM kept GROUP BY calendar_year, cust_hier_lvl_1
    UNION ALL
    SELECT calendar_year AS "YEAR", 2 AS level,
        cust_hier_lvl_1 AS "CUST_HIER_LVL_1", cust_hier_lvl_2 AS "CUST_HIER_LVL_2", CAST(NULL AS VARCHAR) AS "CUST_HIER_LVL_3", CAST(NULL AS VARCHAR) AS "CUST_HIER_LVL_4", CAST(NULL AS VARCHAR) AS "CUST_HIER_LVL_5",
        coalesce(sum(gross_sales_net), 0) AS gs, coalesce(sum(gross_to_net), 0) AS gtn,
        coalesce(sum(net_sales), 0) AS ns, coalesce(sum(margin), 0) AS mg,
        sum(coalesce(sum(net_sales), 0)) OVER (PARTITION BY calendar_year, cust_hier_lvl_1) AS parent
    FROM kept GROUP BY calendar_year, cust_hier_lvl_1, cust_hier_lvl_2
    UNION ALL
    SELECT calendar_year AS "YEAR", 3 AS level,
        cust_hier_lvl_1 AS "CUST_HIER_LVL_1", cust_hier_lvl_2 AS "CUST_HIER_LVL_2", cust_hier_lvl_3 AS "CUST_HIER_LVL_3", CAST(NULL AS VARCHAR) AS "CUST_HIER_LVL_4", CAST(NULL AS VARCHAR) AS "CUST_HIER_LVL_5",
        coalesce(sum(gross_sales_net), 0) AS gs, coalesce(sum(gross_to_net), 0) AS gtn,
        coalesce(sum(net_sales), 0) AS ns, coalesce(sum(margin), 0) AS mg,
        sum(coalesce(sum(net_sales), 0)) OVER (PARTITION BY calendar_year, cust_hier_lvl_1, cust_hier_lvl_2) AS parent
    FROM kept GROUP BY calendar_year, cust_hier_lvl_1, cust_hier_lvl_2, cust_hier_lvl_3
    UNION ALL
    SELECT calendar_year AS "YEAR", 4 AS level,
        cust_hier_lvl_1 AS "CUST_HIER_LVL_1", cust_hier_lvl_2 AS "CUST_HIER_LVL_2", cust_hier_lvl_3 AS "CUST_HIER_LVL_3", cust_hier_lvl_4 AS "CUST_HIER_LVL_4", CAST(NULL AS VARCHAR) AS "CUST_HIER_LVL_5",
        coalesce(sum(gross_sales_net), 0) AS gs, coalesce(sum(gross_to_net), 0) AS gtn,
        coalesce(sum(net_sales), 0) AS ns, coalesce(sum(margin), 0) AS mg,
        sum(coalesce(sum(net_sales), 0)) OVER (PARTITION BY calendar_year, cust_hier_lvl_1, cust_hier_lvl_2, cust_hier_lvl_3) AS parent
    FROM kept GROUP BY calendar_year, cust_hier_lvl_1, cust_hier_lvl_2, cust_hier_lvl_3, cust_hier_lvl_4
    UNION ALL
    SELECT calendar_year AS "YEAR", 5 AS level,
        cust_hier_lvl_1 AS "CUST_HIER_LVL_1", cust_hier_lvl_2 AS "CUST_HIER_LVL_2", cust_hier_lvl_3 AS "CUST_HIER_LVL_3", cust_hier_lvl_4 AS "CUST_HIER_LVL_4", cust_hier_lvl_5 AS "CUST_HIER_LVL_5",
        coalesce(sum(gross_sales_net), 0) AS gs, coalesce(sum(gross_to_net), 0) AS gtn,
        coalesce(sum(net_sales), 0) AS ns, coalesce(sum(margin), 0) AS mg,
        sum(coalesce(sum(net_sales), 0)) OVER (PARTITION BY calendar_year, cust_hier_lvl_1, cust_hier_lvl_2, cust_hier_lvl_3, cust_hier_lvl_4) AS parent
    FROM kept GROUP BY calendar_year, cust_hier_lvl_1, cust_hier_lvl_2, cust_hier_lvl_3, cust_hier_lvl_4, cust_hier_lvl_5
)
SELECT "YEAR", level, "CUST_HIER_LVL_1", "CUST_HIER_LVL_2", "CUST_HIER_LVL_3", "CUST_HIER_LVL_4", "CUST_HIER_LVL_5",
    CAST(gs AS DECIMAL(38,4)) AS gross_sales, CAST(gtn AS DECIMAL(38,4)) AS gross_to_net,
    CAST(ns AS DECIMAL(38,4)) AS net_sales, CAST(mg AS DECIMAL(38,4)) AS margin,
    CAST(gtn AS DOUBLE) / nullif(CAST(gs AS DOUBLE), 0) AS trade_rate,
    CAST(ns AS DOUBLE) / nullif(CAST(parent AS DOUBLE), 0) AS share_of_parent
FROM nodes
