SELECT 'RAW_CUSTOMERS' AS SOURCE_NAME, CAST(count(*) AS BIGINT) AS ROW_COUNT,
       ['CUSTOMER_ID', 'FIRST_NAME', 'LAST_NAME', 'CUSTOMER_EMAIL', 'CITY', 'COUNTRY', 'CREATED_DATE', 'LANDED_AT'] AS COLUMN_NAMES,
       count(*) > 0 AS HAS_ROWS FROM raw_customers
UNION ALL SELECT 'RAW_ORDERS', CAST(count(*) AS BIGINT),
       ['ORDER_ID', 'CUSTOMER_ID', 'PRODUCT_ID', 'STORE_KEY', 'ORDER_DATE', 'TOTAL_PRICE', 'ORDER_STATE', 'LANDED_AT'],
       count(*) > 0 FROM raw_orders
UNION ALL SELECT 'RAW_PRODUCTS', CAST(count(*) AS BIGINT), ['PRODUCT_ID', 'SUPPLIER_ID', 'LANDED_AT'],
       count(*) > 0 FROM raw_products
