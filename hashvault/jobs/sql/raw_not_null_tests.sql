SELECT 'not_null_' || TABLE_NAME || '_' || COLUMN_NAME AS TEST_NAME, TABLE_NAME, COLUMN_NAME,
       FAILURES, CASE WHEN FAILURES = 0 THEN 'PASS' ELSE 'FAIL' END AS STATUS
FROM (
  SELECT 'RAW_CUSTOMERS' AS TABLE_NAME, 'CUSTOMER_ID' AS COLUMN_NAME,
         CAST(count(*) FILTER (WHERE CUSTOMER_ID IS NULL) AS BIGINT) AS FAILURES FROM raw_customers
  UNION ALL SELECT 'RAW_ORDERS', 'ORDER_ID', CAST(count(*) FILTER (WHERE ORDER_ID IS NULL) AS BIGINT) FROM raw_orders
  UNION ALL SELECT 'RAW_ORDERS', 'CUSTOMER_ID', CAST(count(*) FILTER (WHERE CUSTOMER_ID IS NULL) AS BIGINT) FROM raw_orders
  UNION ALL SELECT 'RAW_ORDERS', 'PRODUCT_ID', CAST(count(*) FILTER (WHERE PRODUCT_ID IS NULL) AS BIGINT) FROM raw_orders
  UNION ALL SELECT 'RAW_ORDERS', 'STORE_KEY', CAST(count(*) FILTER (WHERE STORE_KEY IS NULL) AS BIGINT) FROM raw_orders
  UNION ALL SELECT 'RAW_PRODUCTS', 'PRODUCT_ID', CAST(count(*) FILTER (WHERE PRODUCT_ID IS NULL) AS BIGINT) FROM raw_products
  UNION ALL SELECT 'RAW_PRODUCTS', 'SUPPLIER_ID', CAST(count(*) FILTER (WHERE SUPPLIER_ID IS NULL) AS BIGINT) FROM raw_products
)
