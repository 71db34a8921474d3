-- P&L lines kept for reporting, summed over 48 dimensions into 96 measures.
-- Oracle for pnl_summary, written for DuckDB over a view named pnl_lines.
SELECT
    calendar_year AS "YEAR",
    calendar_month AS "MONTH",
    quarter AS "QUARTER",
    calendar_month_year AS "CALYEARMONTH",
    calendar_year_quarter AS "CALYEARQTR",
    currency_flag AS "CURRENCY_FLAG",
    currency AS "CURRENCY",
    value_type AS "VALUE_TYPE",
    CASE version WHEN '' THEN 'Actual' WHEN 'BNY' THEN 'Budget' WHEN 'E03' THEN 'Mar LE' WHEN 'E05' THEN 'May LE' WHEN 'E09' THEN 'Sep LE' ELSE version END AS "VERSION",
    company_code AS "COMP_CODE",
    division_description AS "DIVISION",
    reporting_division_description AS "REP_DIVISION",
    region AS "REGION_ABBR",
    sales_organization AS "Sales Organization",
    region_description AS "REGION",
    country AS "COUNTRY_ABBR",
    country_description AS "COUNTRY",
    subsidiary AS "CDC_ENT",
    subsidiary_description AS "SUBSIDIARY",
    business_segment_profit_center AS "PROFIT_CENTER",
    CASE WHEN sales_office = '' THEN 'NULL' ELSE sales_office END AS "Sales Office",
    CASE WHEN geo_cluster = '' THEN 'NULL' ELSE geo_cluster END AS "Geo Cluster",
    sales_office_description AS "Sales Office Description",
    geo_cluster_description AS "Geo Cluster Description",
    category AS "CATEGORY",
    sub_category AS "SUB_CATEGORY",
    brand_equity AS "BRAND",
    sub_brand AS "SUB_BRAND",
    category_description AS "CATEGORY_DESC",
    sub_category_description AS "SUB_CATEGORY_DESC",
    brand_equity_description AS "BRAND_DESC",
    sub_brand_description AS "SUB_BRAND_DESC",
    material AS "Material",
    variant AS "Variant",
    variant_description AS "Variant Description",
    customer AS "Customer",
    cust_hier_lvl_1 AS "CUST_HIER_LVL_1",
    cust_hier_lvl_2 AS "CUST_HIER_LVL_2",
    cust_hier_lvl_3 AS "CUST_HIER_LVL_3",
    cust_hier_lvl_4 AS "CUST_HIER_LVL_4",
    cust_hier_lvl_5 AS "CUST_HIER_LVL_5",
    cust_hier_lvl_1_description AS "CUST_HIER_LVL_1_DESC",
    cust_hier_lvl_2_description AS "CUST_HIER_LVL_2_DESC",
    cust_hier_lvl_3_description AS "CUST_HIER_LVL_3_DESC",
    cust_hier_lvl_4_description AS "CUST_HIER_LVL_4_DESC",
    cust_hier_lvl_5_description AS "CUST_HIER_LVL_5_DESC",
    retail_environment_middleman AS "Retail Environment / Middleman",
    retail_environment_middleman_description AS "Retail Environment / Middleman Description",
    CAST(coalesce(sum(tons), 0) AS DECIMAL(38,4)) AS "TONS_TOTAL",
    CAST(coalesce(sum(pieces), 0) AS DECIMAL(38,4)) AS "PIECES_TOTAL",
    CAST(coalesce(sum(gross_sales_net), 0) AS DECIMAL(38,4)) AS "GROSS_SALES(NET)",
    CAST(coalesce(sum(gross_to_net), 0) AS DECIMAL(38,4)) AS "GROSS_TO_NET",
    CAST(coalesce(sum(net_sales), 0) AS DECIMAL(38,4)) AS "NET_SALES",
    CAST(coalesce(sum(variable_costs), 0) AS DECIMAL(38,4)) AS "VARIABLE_COST",
    CAST(coalesce(sum(consumer_investment), 0) AS DECIMAL(38,4)) AS "CONSUMER_INVESTMENT",
    CAST(coalesce(sum(customer_investment), 0) AS DECIMAL(38,4)) AS "CUSTOMER_INVESTMENT",
    CAST(coalesce(sum(margin), 0) AS DECIMAL(38,4)) AS "MARGIN",
    CAST(coalesce(sum(non_variable_overhead), 0) AS DECIMAL(38,4)) AS "TOTAL_NVOS",
    CAST(coalesce(sum(operating_contribution), 0) AS DECIMAL(38,4)) AS "OPERATING_CONTRIBUTION",
    CAST(coalesce(sum(total_advertising), 0) AS DECIMAL(38,4)) AS "TOTAL_ADVERTISING",
    CAST(coalesce(sum(division_reserves), 0) AS DECIMAL(38,4)) AS "DIF_RESERVES",
    CAST(coalesce(sum(division_reserves), 0) AS DECIMAL(38,4)) AS "Division Reserves",
    CAST(coalesce(sum(operating_profit), 0) AS DECIMAL(38,4)) AS "OPERATING_PROFIT",
    CAST(coalesce(sum(gross_profit), 0) AS DECIMAL(38,4)) AS "GROSS_PROFIT_MARGIN",
    CAST(coalesce(sum(gross_to_net), 0) + coalesce(sum(media), 0) + coalesce(sum(contest_and_offers_premiums_and_on_packs), 0) + coalesce(sum(consumer_promotion), 0) AS DECIMAL(38,4)) AS "COMMERCIAL_INVESTMENT",
    CAST(coalesce(sum(media), 0) AS DECIMAL(38,4)) AS "MEDIA",
    CAST(coalesce(sum(consumer_promotion), 0) AS DECIMAL(38,4)) AS "CONSUMER_PROMOTION",
    CAST(coalesce(sum(cases), 0) AS DECIMAL(38,4)) AS "CASES",
    CAST(coalesce(sum(special_pack_fg), 0) AS DECIMAL(38,4)) AS "SPECIAL_PACK_FG",
    CAST(coalesce(sum(coupons), 0) AS DECIMAL(38,4)) AS "COUPONS",
    CAST(coalesce(sum(c_and_o_reb_pay), 0) AS DECIMAL(38,4)) AS "C&O - REB/PAY",
    CAST(coalesce(sum(permanent_price_reduction), 0) AS DECIMAL(38,4)) AS "PERMANENT_PRICE_REDUCTION",
    CAST(coalesce(sum(temporary_price_reduction), 0) AS DECIMAL(38,4)) AS "TEMPRARY_PRICE_REDUCTION",
    CAST(coalesce(sum(every_day_low_price), 0) AS DECIMAL(38,4)) AS "EVERY_DAY_LOW_PRICE",
    CAST(coalesce(sum(closeouts), 0) AS DECIMAL(38,4)) AS "CLOSEOUTS",
    CAST(coalesce(sum(inventory_price_reduction), 0) AS DECIMAL(38,4)) AS "INVENTORY_PRICE_REDUCTION",
    CAST(coalesce(sum(prompt_payment), 0) AS DECIMAL(38,4)) AS "PROMPT_PAYMENT",
    CAST(coalesce(sum(efficiency_drivers), 0) AS DECIMAL(38,4)) AS "EFFICIENCY_DRIVERS",
    CAST(coalesce(sum(business_builders_direct), 0) AS DECIMAL(38,4)) AS "BUSINESS_BUILDERS_DIRECT",
    CAST(coalesce(sum(assortment), 0) AS DECIMAL(38,4)) AS "ASSORTMENT",
    CAST(coalesce(sum(customer_promotions), 0) AS DECIMAL(38,4)) AS "CUSTOMER_PROMOTIONS",
    CAST(coalesce(sum(growth_direct), 0) AS DECIMAL(38,4)) AS "GROWTH_DIRECT",
    CAST(coalesce(sum(new_product_incentive), 0) AS DECIMAL(38,4)) AS "NEW_PRODUCT_INCENTIVE",
    CAST(coalesce(sum(shoppers_marketing), 0) AS DECIMAL(38,4)) AS "SHOPPERS_MARKETING",
    CAST(coalesce(sum(business_builders_indirect), 0) AS DECIMAL(38,4)) AS "BUSINESS_BUILDERS_INDIRECT",
    CAST(coalesce(sum(middleman_performance), 0) AS DECIMAL(38,4)) AS "Middleman Performance",
    CAST(coalesce(sum(middleman_infrastructure), 0) AS DECIMAL(38,4)) AS "Middleman Infrastructure",
    CAST(coalesce(sum(growth_indirect), 0) AS DECIMAL(38,4)) AS "Growth Indirect",
    CAST(coalesce(sum(indirect_retailer_investment), 0) AS DECIMAL(38,4)) AS "Indirect Retailer Investment",
    CAST(coalesce(sum(other_customer_investment), 0) AS DECIMAL(38,4)) AS "Other Customer Investment",
    CAST(coalesce(sum(listing_allowances), 0) AS DECIMAL(38,4)) AS "Listing Allowances",
    CAST(coalesce(sum(non_performance_trade_payment), 0) AS DECIMAL(38,4)) AS "Non Performance Trade Payment",
    CAST(coalesce(sum(net_working_media), 0) AS DECIMAL(38,4)) AS "Net Working Media",
    CAST(coalesce(sum(net_production_cost), 0) AS DECIMAL(38,4)) AS "Net Production Cost",
    CAST(coalesce(sum(other_media), 0) AS DECIMAL(38,4)) AS "Other Media",
    CAST(coalesce(sum(couponing_distrib_and_printing), 0) AS DECIMAL(38,4)) AS "Couponing Distrib. and Printing",
    CAST(coalesce(sum(sampling), 0) AS DECIMAL(38,4)) AS "Sampling",
    CAST(coalesce(sum(contests_prizes_publicity), 0) AS DECIMAL(38,4)) AS "Contests - Prizes / Publicity",
    CAST(coalesce(sum(house_to_house_sell), 0) AS DECIMAL(38,4)) AS "House to House Sell",
    CAST(coalesce(sum(prof_relations), 0) AS DECIMAL(38,4)) AS "Prof Relations",
    CAST(coalesce(sum(school_program), 0) AS DECIMAL(38,4)) AS "School Program",
    CAST(coalesce(sum(display_and_printed_matter_total), 0) AS DECIMAL(38,4)) AS "Display and Printed Matter(Total)",
    CAST(coalesce(sum(third_party_consumer_insights), 0) AS DECIMAL(38,4)) AS "3rd Party Consumer Insights",
    CAST(coalesce(sum(other_promotion_third_party_payments), 0) AS DECIMAL(38,4)) AS "Other Promotion - 3rd Party Payments",
    CAST(coalesce(sum(in_store_promotion_third_party_payments), 0) AS DECIMAL(38,4)) AS "In-store Promotion - 3rd Party Payments",
    CAST(coalesce(sum(future_advertising), 0) AS DECIMAL(38,4)) AS "Future Advertising",
    CAST(coalesce(sum(operating_profit), 0) AS DECIMAL(38,4)) AS "Operating Profit",
    CAST(coalesce(sum(net_profit_after_tax), 0) AS DECIMAL(38,4)) AS "Net Profit After Tax",
    CAST(coalesce(sum(gross_profit), 0) AS DECIMAL(38,4)) AS "Gross Profit",
    CAST(coalesce(sum(invoiced_sales), 0) AS DECIMAL(38,4)) AS "Invoiced Sales",
    CAST(coalesce(sum(variable_manufacturing_expenses), 0) AS DECIMAL(38,4)) AS "Variable Manufacturing Expenses",
    CAST(coalesce(sum(purchase_finished_goods), 0) AS DECIMAL(38,4)) AS "Purchase Finished Goods",
    CAST(coalesce(sum(duties_on_import_fg), 0) AS DECIMAL(38,4)) AS "Duties on Import FG",
    CAST(coalesce(sum(variable_factory_costs), 0) AS DECIMAL(38,4)) AS "Variable Factory Costs",
    CAST(coalesce(sum(packing_material), 0) AS DECIMAL(38,4)) AS "Packing Material",
    CAST(coalesce(sum(raw_materials), 0) AS DECIMAL(38,4)) AS "Raw Materials",
    CAST(coalesce(sum(other_vfc), 0) AS DECIMAL(38,4)) AS "Other VFC",
    CAST(coalesce(sum(sourcing_expense), 0) AS DECIMAL(38,4)) AS "Sourcing Expense",
    CAST(coalesce(sum(conversion_labor), 0) AS DECIMAL(38,4)) AS "Conversion Labor",
    CAST(coalesce(sum(conversion_expense), 0) AS DECIMAL(38,4)) AS "Conversion Expense",
    CAST(coalesce(sum(other_other_vfc), 0) AS DECIMAL(38,4)) AS "Other (Other VFC)",
    CAST(coalesce(sum(variable_variances), 0) AS DECIMAL(38,4)) AS "variable variances",
    CAST(coalesce(sum(ppv_variance), 0) AS DECIMAL(38,4)) AS "PPV Variance",
    CAST(coalesce(sum(loss_and_gain_variance), 0) AS DECIMAL(38,4)) AS "Loss & Gain Variance",
    CAST(coalesce(sum(other_variable_variances), 0) AS DECIMAL(38,4)) AS "Other Variable Variances",
    CAST(coalesce(sum(co_packing_costs), 0) AS DECIMAL(38,4)) AS "Co-Packing Costs",
    CAST(coalesce(sum(variable_logistics_costs), 0) AS DECIMAL(38,4)) AS "Variable Logistics Costs",
    CAST(coalesce(sum(replenish_freight_local), 0) AS DECIMAL(38,4)) AS "Replenish. Freight Local",
    CAST(coalesce(sum(replenishment_freight_ico), 0) AS DECIMAL(38,4)) AS "Replenishment Freight ICO",
    CAST(coalesce(sum(warehousing_variable), 0) AS DECIMAL(38,4)) AS "Warehousing Variable",
    CAST(coalesce(sum(warehousing_variable_ico), 0) AS DECIMAL(38,4)) AS "Warehousing Variable ICO",
    CAST(coalesce(sum(variable_warehouse_variance), 0) AS DECIMAL(38,4)) AS "Variable Warehouse Variance",
    CAST(coalesce(sum(freight_to_customers), 0) AS DECIMAL(38,4)) AS "Freight to Customers",
    CAST(coalesce(sum(other_vlc), 0) AS DECIMAL(38,4)) AS "Other (VLC)",
    CAST(coalesce(sum(other_variable_tdc_related), 0) AS DECIMAL(38,4)) AS "OTHER VARIABLE TDC RELATED",
    CAST(coalesce(sum(economic_margin_adjustment), 0) AS DECIMAL(38,4)) AS "Economic Margin Adjustment",
    CAST(coalesce(sum(revaluation), 0) AS DECIMAL(38,4)) AS "Revaluation",
    CAST(coalesce(sum(contest_and_offers_premiums_and_on_packs), 0) AS DECIMAL(38,4)) AS "Contest & Offers - Premiums and On-packs",
    CAST(coalesce(sum(other_var_tdc), 0) AS DECIMAL(38,4)) AS "Other (Var. TDC)",
    CAST(coalesce(sum(green_dot), 0) AS DECIMAL(38,4)) AS "Green Dot",
    CAST(coalesce(sum(other_variable_non_tdc_related), 0) AS DECIMAL(38,4)) AS "OTHER VARIABLE NON TDC RELATED",
    CAST(coalesce(sum(bad_debts), 0) AS DECIMAL(38,4)) AS "Bad Debts",
    CAST(coalesce(sum(sales_commissions), 0) AS DECIMAL(38,4)) AS "Sales Commissions",
    CAST(coalesce(sum(other_var_non_tdc), 0) AS DECIMAL(38,4)) AS "Other (Var non TDC)"
FROM pnl_lines
WHERE version IN ('', 'BNY', 'E03', 'E05', 'E09')
  AND multi_pack_flag IN ('', '0', '3', '8', '9')
  AND inter_company_flag IN ('', '0', '3', '8')
  AND (currency_flag || currency) <> 'LCUSD'
GROUP BY ALL
