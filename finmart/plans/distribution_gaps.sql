-- Every customer against every sub-brand that another customer of its environment buys.
WITH lines AS (
  SELECT * FROM pnl_lines
  WHERE version = '' AND currency_flag = 'GC' AND currency IS NOT NULL
    AND multi_pack_flag IN ('', '0', '3', '8', '9') AND inter_company_flag IN ('', '0', '3', '8')
    AND calendar_month_year BETWEEN '202310' AND '202409' AND customer <> ''
), members AS (
  SELECT DISTINCT retail_environment_middleman AS environment, customer FROM lines WHERE retail_environment_middleman <> ''
), bought AS (
  SELECT customer, sub_brand, sum(net_sales) AS net_sales FROM lines WHERE sub_brand <> '' GROUP BY ALL HAVING sum(net_sales) > 0
), gaps AS (
  SELECT m.environment, m.customer, b.sub_brand, count(*) AS buyers, sum(b.net_sales) AS sales
  FROM members m JOIN members other ON other.environment = m.environment AND other.customer <> m.customer
  JOIN bought b ON b.customer = other.customer
  WHERE NOT EXISTS (SELECT 1 FROM bought own WHERE own.customer = m.customer AND own.sub_brand = b.sub_brand)
  GROUP BY ALL
)
SELECT environment AS RETAIL_ENVIRONMENT, customer AS Customer,
  row_number() OVER (PARTITION BY environment, customer ORDER BY buyers DESC, sales DESC, encode(sub_brand)) AS rank,
  sub_brand AS SUB_BRAND, buyers AS buying_customers, sales AS their_net_sales
FROM gaps QUALIFY rank <= 10
