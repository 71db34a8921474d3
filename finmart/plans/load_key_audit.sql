-- Behaviour of the 16-column load key on the reporting table, per branch.
WITH mart AS (
{{_mart_rows}}
),
keyed AS (
    SELECT
        CASE WHEN "CURRENCY_FLAG" IS NOT NULL THEN 'PNL' ELSE 'GROWTH' END AS branch,
        "CALYEARMONTH", "CURRENCY_FLAG", "VALUE_TYPE", "VERSION", "COMP_CODE", "PROFIT_CENTER",
        "BUSINESS_SEGMENT", "SUB_BRAND", "MBCLUSTER", "Material", "Variant",
        "CUST_HIER_LVL_1", "CUST_HIER_LVL_2", "CUST_HIER_LVL_3", "CUST_HIER_LVL_4", "CUST_HIER_LVL_5",
        count(*) AS n
    FROM mart
    GROUP BY ALL
),
per_branch AS (
    SELECT
        branch,
        sum(n) AS n_rows,
        count(*) AS n_keys,
        sum(n) FILTER (WHERE "CALYEARMONTH" IS NULL OR "CURRENCY_FLAG" IS NULL OR "VALUE_TYPE" IS NULL
            OR "VERSION" IS NULL OR "COMP_CODE" IS NULL OR "PROFIT_CENTER" IS NULL OR "BUSINESS_SEGMENT" IS NULL
            OR "SUB_BRAND" IS NULL OR "MBCLUSTER" IS NULL OR "Material" IS NULL OR "Variant" IS NULL
            OR "CUST_HIER_LVL_1" IS NULL OR "CUST_HIER_LVL_2" IS NULL OR "CUST_HIER_LVL_3" IS NULL
            OR "CUST_HIER_LVL_4" IS NULL OR "CUST_HIER_LVL_5" IS NULL) AS n_null_key_rows,
        count(*) FILTER (WHERE n >= 2) AS n_shared_keys
    FROM keyed
    GROUP BY branch
)
SELECT b.branch,
       CAST(coalesce(p.n_rows, 0) AS BIGINT) AS n_rows,
       CAST(coalesce(p.n_keys, 0) AS BIGINT) AS n_keys,
       CAST(coalesce(p.n_null_key_rows, 0) AS BIGINT) AS n_null_key_rows,
       CAST(coalesce(p.n_shared_keys, 0) AS BIGINT) AS n_shared_keys
FROM (VALUES ('PNL'), ('GROWTH')) AS b(branch)
LEFT JOIN per_branch p ON p.branch = b.branch
