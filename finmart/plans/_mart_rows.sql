-- The 159 data columns of the reporting table: the P&L summary and the labelled
-- growth summary padded to one schema and stacked by position. Growth rows carry
-- the region name under "Sales Organization", the country code under "REGION"
-- and NULL under "COUNTRY_ABBR"; CATEGORY_DESC holds the category code or 'Other'.
WITH pnl AS (
{{pnl_summary}}
),
growth AS (
{{growth_summary}}
)
SELECT
    "YEAR",
    "MONTH",
    "QUARTER",
    "CALYEARMONTH",
    "CALYEARQTR",
    "CURRENCY_FLAG",
    "CURRENCY",
    "VALUE_TYPE",
    "VERSION",
    "COMP_CODE",
    "CDC_ENT",
    "DIVISION",
    "REP_DIVISION",
    "REGION_ABBR",
    "Sales Organization",
    "REGION",
    "COUNTRY_ABBR",
    "COUNTRY",
    "SUBSIDIARY",
    "PROFIT_CENTER",
    CAST(NULL AS VARCHAR) AS "BUSINESS_SEGMENT",
    "Sales Office",
    "Geo Cluster",
    "Sales Office Description",
    "Geo Cluster Description",
    CASE WHEN "CATEGORY" IS NULL OR "CATEGORY" IN ('', 'NULL') THEN 'Other' ELSE "CATEGORY" END AS "CATEGORY_DESC",
    CAST(NULL AS VARCHAR) AS "MBCLUSTER",
    "SUB_CATEGORY_DESC",
    "BRAND_DESC",
    "SUB_BRAND_DESC",
    "CATEGORY",
    "SUB_CATEGORY",
    "BRAND",
    "SUB_BRAND",
    "Material",
    "Variant",
    "Variant Description",
    "Customer",
    "CUST_HIER_LVL_1",
    "CUST_HIER_LVL_2",
    "CUST_HIER_LVL_3",
    "CUST_HIER_LVL_4",
    "CUST_HIER_LVL_5",
    "CUST_HIER_LVL_1_DESC",
    "CUST_HIER_LVL_2_DESC",
    "CUST_HIER_LVL_3_DESC",
    "CUST_HIER_LVL_4_DESC",
    "CUST_HIER_LVL_5_DESC",
    "Retail Environment / Middleman",
    "Retail Environment / Middleman Description",
    CAST(0 AS DECIMAL(38,4)) AS "BASE_VOLUME",
    CAST(0 AS DECIMAL(38,4)) AS "ALL_IN_VOLUME",
    CAST(0 AS DECIMAL(38,4)) AS "SPI",
    CAST(0 AS DECIMAL(38,4)) AS "FX",
    CAST(0 AS DECIMAL(38,4)) AS "NET_SALES_CP",
    CAST(0 AS DECIMAL(38,4)) AS "NET_SALES_PP",
    CAST(0 AS DECIMAL(38,4)) AS "VOL_ACQ",
    CAST(0 AS DECIMAL(38,4)) AS "VOL_DIS",
    CAST(0 AS DECIMAL(38,4)) AS "SPI_DISPOSITION",
    CAST(0 AS DECIMAL(38,4)) AS "FX_DISPOSITION",
    CAST(0 AS DECIMAL(38,4)) AS "NSPI",
    CAST(0 AS DECIMAL(38,4)) AS "CON_SPI",
    CAST(0 AS DECIMAL(38,4)) AS "CUS_SPI",
    "TONS_TOTAL",
    "PIECES_TOTAL",
    "GROSS_SALES(NET)",
    "GROSS_TO_NET",
    "NET_SALES",
    "VARIABLE_COST",
    "CONSUMER_INVESTMENT",
    "CUSTOMER_INVESTMENT",
    "MARGIN",
    "TOTAL_NVOS",
    "OPERATING_CONTRIBUTION",
    "TOTAL_ADVERTISING",
    "DIF_RESERVES",
    "OPERATING_PROFIT",
    "GROSS_PROFIT_MARGIN",
    "COMMERCIAL_INVESTMENT",
    "MEDIA",
    "CONSUMER_PROMOTION",
    "CASES",
    "SPECIAL_PACK_FG",
    "COUPONS",
    "C&O - REB/PAY",
    "PERMANENT_PRICE_REDUCTION",
    "TEMPRARY_PRICE_REDUCTION",
    "EVERY_DAY_LOW_PRICE",
    "CLOSEOUTS",
    "INVENTORY_PRICE_REDUCTION",
    "PROMPT_PAYMENT",
    "EFFICIENCY_DRIVERS",
    "BUSINESS_BUILDERS_DIRECT",
    "ASSORTMENT",
    "CUSTOMER_PROMOTIONS",
    "GROWTH_DIRECT",
    "NEW_PRODUCT_INCENTIVE",
    "SHOPPERS_MARKETING",
    "BUSINESS_BUILDERS_INDIRECT",
    "Middleman Performance",
    "Middleman Infrastructure",
    "Growth Indirect",
    "Indirect Retailer Investment",
    "Other Customer Investment",
    "Listing Allowances",
    "Non Performance Trade Payment",
    "Net Working Media",
    "Net Production Cost",
    "Other Media",
    "Couponing Distrib. and Printing",
    "Sampling",
    "Contests - Prizes / Publicity",
    "House to House Sell",
    "Prof Relations",
    "School Program",
    "Display and Printed Matter(Total)",
    "3rd Party Consumer Insights",
    "Other Promotion - 3rd Party Payments",
    "In-store Promotion - 3rd Party Payments",
    "Future Advertising",
    "Division Reserves",
    "Operating Profit",
    "Net Profit After Tax",
    "Gross Profit",
    "Invoiced Sales",
    "Variable Manufacturing Expenses",
    "Purchase Finished Goods",
    "Duties on Import FG",
    "Variable Factory Costs",
    "Packing Material",
    "Raw Materials",
    "Other VFC",
    "Sourcing Expense",
    "Conversion Labor",
    "Conversion Expense",
    "Other (Other VFC)",
    "variable variances",
    "PPV Variance",
    "Loss & Gain Variance",
    "Other Variable Variances",
    "Co-Packing Costs",
    "Variable Logistics Costs",
    "Replenish. Freight Local",
    "Replenishment Freight ICO",
    "Warehousing Variable",
    "Warehousing Variable ICO",
    "Variable Warehouse Variance",
    "Freight to Customers",
    "Other (VLC)",
    "OTHER VARIABLE TDC RELATED",
    "Economic Margin Adjustment",
    "Revaluation",
    "Contest & Offers - Premiums and On-packs",
    "Other (Var. TDC)",
    "Green Dot",
    "OTHER VARIABLE NON TDC RELATED",
    "Bad Debts",
    "Sales Commissions",
    "Other (Var non TDC)"
FROM pnl
UNION ALL
SELECT
    "YEAR",
    "MONTH",
    "QUARTER",
    "CALYEARMONTH",
    "CALYEARQTR",
    "CURRENCY_FLAG",
    "CURRENCY",
    "VALUE_TYPE",
    "VERSION",
    "COMP_CODE",
    "CDC_ENT",
    "DIVISION",
    "REP_DIVISION",
    "REGION_ABBR",
    "REGION" AS "Sales Organization",
    "COUNTRY_ABBR" AS "REGION",
    CAST(NULL AS VARCHAR) AS "COUNTRY_ABBR",
    "COUNTRY",
    "SUBSIDIARY",
    CAST(NULL AS VARCHAR) AS "PROFIT_CENTER",
    "BUSINESS_SEGMENT",
    CAST(NULL AS VARCHAR) AS "Sales Office",
    CAST(NULL AS VARCHAR) AS "Geo Cluster",
    CAST(NULL AS VARCHAR) AS "Sales Office Description",
    CAST(NULL AS VARCHAR) AS "Geo Cluster Description",
    CASE WHEN "CATEGORY" IS NULL OR "CATEGORY" IN ('', 'NULL') THEN 'Other' ELSE "CATEGORY" END AS "CATEGORY_DESC",
    "MBCLUSTER",
    "SUB_CATEGORY_DESC",
    "BRAND_DESC",
    "SUB_BRAND_DESC",
    "CATEGORY",
    "SUB_CATEGORY",
    "BRAND",
    "SUB_BRAND",
    CAST(NULL AS VARCHAR) AS "Material",
    CAST(NULL AS VARCHAR) AS "Variant",
    CAST(NULL AS VARCHAR) AS "Variant Description",
    CAST(NULL AS VARCHAR) AS "Customer",
    CAST(NULL AS VARCHAR) AS "CUST_HIER_LVL_1",
    CAST(NULL AS VARCHAR) AS "CUST_HIER_LVL_2",
    CAST(NULL AS VARCHAR) AS "CUST_HIER_LVL_3",
    CAST(NULL AS VARCHAR) AS "CUST_HIER_LVL_4",
    CAST(NULL AS VARCHAR) AS "CUST_HIER_LVL_5",
    CAST(NULL AS VARCHAR) AS "CUST_HIER_LVL_1_DESC",
    CAST(NULL AS VARCHAR) AS "CUST_HIER_LVL_2_DESC",
    CAST(NULL AS VARCHAR) AS "CUST_HIER_LVL_3_DESC",
    CAST(NULL AS VARCHAR) AS "CUST_HIER_LVL_4_DESC",
    CAST(NULL AS VARCHAR) AS "CUST_HIER_LVL_5_DESC",
    CAST(NULL AS VARCHAR) AS "Retail Environment / Middleman",
    CAST(NULL AS VARCHAR) AS "Retail Environment / Middleman Description",
    "BASE_VOLUME",
    "ALL_IN_VOLUME",
    "SPI",
    "FX",
    "NET_SALES_CP",
    "NET_SALES_PP",
    "VOL_ACQ",
    "VOL_DIS",
    "SPI_DISPOSITION",
    "FX_DISPOSITION",
    "NSPI",
    "CON_SPI",
    "CUS_SPI",
    CAST(0 AS DECIMAL(38,4)) AS "TONS_TOTAL",
    CAST(0 AS DECIMAL(38,4)) AS "PIECES_TOTAL",
    CAST(0 AS DECIMAL(38,4)) AS "GROSS_SALES(NET)",
    CAST(0 AS DECIMAL(38,4)) AS "GROSS_TO_NET",
    CAST(0 AS DECIMAL(38,4)) AS "NET_SALES",
    CAST(0 AS DECIMAL(38,4)) AS "VARIABLE_COST",
    CAST(0 AS DECIMAL(38,4)) AS "CONSUMER_INVESTMENT",
    CAST(0 AS DECIMAL(38,4)) AS "CUSTOMER_INVESTMENT",
    CAST(0 AS DECIMAL(38,4)) AS "MARGIN",
    CAST(0 AS DECIMAL(38,4)) AS "TOTAL_NVOS",
    CAST(0 AS DECIMAL(38,4)) AS "OPERATING_CONTRIBUTION",
    CAST(0 AS DECIMAL(38,4)) AS "TOTAL_ADVERTISING",
    CAST(0 AS DECIMAL(38,4)) AS "DIF_RESERVES",
    CAST(0 AS DECIMAL(38,4)) AS "OPERATING_PROFIT",
    CAST(0 AS DECIMAL(38,4)) AS "GROSS_PROFIT_MARGIN",
    CAST(0 AS DECIMAL(38,4)) AS "COMMERCIAL_INVESTMENT",
    CAST(0 AS DECIMAL(38,4)) AS "MEDIA",
    CAST(0 AS DECIMAL(38,4)) AS "CONSUMER_PROMOTION",
    CAST(0 AS DECIMAL(38,4)) AS "CASES",
    CAST(0 AS DECIMAL(38,4)) AS "SPECIAL_PACK_FG",
    CAST(0 AS DECIMAL(38,4)) AS "COUPONS",
    CAST(0 AS DECIMAL(38,4)) AS "C&O - REB/PAY",
    CAST(0 AS DECIMAL(38,4)) AS "PERMANENT_PRICE_REDUCTION",
    CAST(0 AS DECIMAL(38,4)) AS "TEMPRARY_PRICE_REDUCTION",
    CAST(0 AS DECIMAL(38,4)) AS "EVERY_DAY_LOW_PRICE",
    CAST(0 AS DECIMAL(38,4)) AS "CLOSEOUTS",
    CAST(0 AS DECIMAL(38,4)) AS "INVENTORY_PRICE_REDUCTION",
    CAST(0 AS DECIMAL(38,4)) AS "PROMPT_PAYMENT",
    CAST(0 AS DECIMAL(38,4)) AS "EFFICIENCY_DRIVERS",
    CAST(0 AS DECIMAL(38,4)) AS "BUSINESS_BUILDERS_DIRECT",
    CAST(0 AS DECIMAL(38,4)) AS "ASSORTMENT",
    CAST(0 AS DECIMAL(38,4)) AS "CUSTOMER_PROMOTIONS",
    CAST(0 AS DECIMAL(38,4)) AS "GROWTH_DIRECT",
    CAST(0 AS DECIMAL(38,4)) AS "NEW_PRODUCT_INCENTIVE",
    CAST(0 AS DECIMAL(38,4)) AS "SHOPPERS_MARKETING",
    CAST(0 AS DECIMAL(38,4)) AS "BUSINESS_BUILDERS_INDIRECT",
    CAST(0 AS DECIMAL(38,4)) AS "Middleman Performance",
    CAST(0 AS DECIMAL(38,4)) AS "Middleman Infrastructure",
    CAST(0 AS DECIMAL(38,4)) AS "Growth Indirect",
    CAST(0 AS DECIMAL(38,4)) AS "Indirect Retailer Investment",
    CAST(0 AS DECIMAL(38,4)) AS "Other Customer Investment",
    CAST(0 AS DECIMAL(38,4)) AS "Listing Allowances",
    CAST(0 AS DECIMAL(38,4)) AS "Non Performance Trade Payment",
    CAST(0 AS DECIMAL(38,4)) AS "Net Working Media",
    CAST(0 AS DECIMAL(38,4)) AS "Net Production Cost",
    CAST(0 AS DECIMAL(38,4)) AS "Other Media",
    CAST(0 AS DECIMAL(38,4)) AS "Couponing Distrib. and Printing",
    CAST(0 AS DECIMAL(38,4)) AS "Sampling",
    CAST(0 AS DECIMAL(38,4)) AS "Contests - Prizes / Publicity",
    CAST(0 AS DECIMAL(38,4)) AS "House to House Sell",
    CAST(0 AS DECIMAL(38,4)) AS "Prof Relations",
    CAST(0 AS DECIMAL(38,4)) AS "School Program",
    CAST(0 AS DECIMAL(38,4)) AS "Display and Printed Matter(Total)",
    CAST(0 AS DECIMAL(38,4)) AS "3rd Party Consumer Insights",
    CAST(0 AS DECIMAL(38,4)) AS "Other Promotion - 3rd Party Payments",
    CAST(0 AS DECIMAL(38,4)) AS "In-store Promotion - 3rd Party Payments",
    CAST(0 AS DECIMAL(38,4)) AS "Future Advertising",
    CAST(0 AS DECIMAL(38,4)) AS "Division Reserves",
    CAST(0 AS DECIMAL(38,4)) AS "Operating Profit",
    CAST(0 AS DECIMAL(38,4)) AS "Net Profit After Tax",
    CAST(0 AS DECIMAL(38,4)) AS "Gross Profit",
    CAST(0 AS DECIMAL(38,4)) AS "Invoiced Sales",
    CAST(0 AS DECIMAL(38,4)) AS "Variable Manufacturing Expenses",
    CAST(0 AS DECIMAL(38,4)) AS "Purchase Finished Goods",
    CAST(0 AS DECIMAL(38,4)) AS "Duties on Import FG",
    CAST(0 AS DECIMAL(38,4)) AS "Variable Factory Costs",
    CAST(0 AS DECIMAL(38,4)) AS "Packing Material",
    CAST(0 AS DECIMAL(38,4)) AS "Raw Materials",
    CAST(0 AS DECIMAL(38,4)) AS "Other VFC",
    CAST(0 AS DECIMAL(38,4)) AS "Sourcing Expense",
    CAST(0 AS DECIMAL(38,4)) AS "Conversion Labor",
    CAST(0 AS DECIMAL(38,4)) AS "Conversion Expense",
    CAST(0 AS DECIMAL(38,4)) AS "Other (Other VFC)",
    CAST(0 AS DECIMAL(38,4)) AS "variable variances",
    CAST(0 AS DECIMAL(38,4)) AS "PPV Variance",
    CAST(0 AS DECIMAL(38,4)) AS "Loss & Gain Variance",
    CAST(0 AS DECIMAL(38,4)) AS "Other Variable Variances",
    CAST(0 AS DECIMAL(38,4)) AS "Co-Packing Costs",
    CAST(0 AS DECIMAL(38,4)) AS "Variable Logistics Costs",
    CAST(0 AS DECIMAL(38,4)) AS "Replenish. Freight Local",
    CAST(0 AS DECIMAL(38,4)) AS "Replenishment Freight ICO",
    CAST(0 AS DECIMAL(38,4)) AS "Warehousing Variable",
    CAST(0 AS DECIMAL(38,4)) AS "Warehousing Variable ICO",
    CAST(0 AS DECIMAL(38,4)) AS "Variable Warehouse Variance",
    CAST(0 AS DECIMAL(38,4)) AS "Freight to Customers",
    CAST(0 AS DECIMAL(38,4)) AS "Other (VLC)",
    CAST(0 AS DECIMAL(38,4)) AS "OTHER VARIABLE TDC RELATED",
    CAST(0 AS DECIMAL(38,4)) AS "Economic Margin Adjustment",
    CAST(0 AS DECIMAL(38,4)) AS "Revaluation",
    CAST(0 AS DECIMAL(38,4)) AS "Contest & Offers - Premiums and On-packs",
    CAST(0 AS DECIMAL(38,4)) AS "Other (Var. TDC)",
    CAST(0 AS DECIMAL(38,4)) AS "Green Dot",
    CAST(0 AS DECIMAL(38,4)) AS "OTHER VARIABLE NON TDC RELATED",
    CAST(0 AS DECIMAL(38,4)) AS "Bad Debts",
    CAST(0 AS DECIMAL(38,4)) AS "Sales Commissions",
    CAST(0 AS DECIMAL(38,4)) AS "Other (Var non TDC)"
FROM growth
