SELECT 'HUB_CUSTOMER' AS TABLE_NAME, md5(CAST(CUSTOMER_ID AS VARCHAR)) AS ROW_KEY, CAST(NULL AS VARCHAR) AS HASHDIFF,
       CAST(min(CAST(LANDED_AT AS DATE)) + 1 AS TIMESTAMP) AS LOAD_TS
FROM raw_customers WHERE CUSTOMER_ID IS NOT NULL GROUP BY CUSTOMER_ID
UNION ALL SELECT 'HUB_ORDER', md5(CAST(ORDER_ID AS VARCHAR)), NULL, CAST(min(CAST(LANDED_AT AS DATE)) + 1 AS TIMESTAMP)
FROM raw_orders WHERE ORDER_ID IS NOT NULL GROUP BY ORDER_ID
UNION ALL SELECT 'HUB_PRODUCT', md5(CAST(PRODUCT_ID AS VARCHAR)), NULL, CAST(min(CAST(LANDED_AT AS DATE)) + 1 AS TIMESTAMP)
FROM raw_products WHERE PRODUCT_ID IS NOT NULL GROUP BY PRODUCT_ID
UNION ALL SELECT 'HUB_STORE', md5(STORE_KEY), NULL, CAST(min(CAST(LANDED_AT AS DATE)) + 1 AS TIMESTAMP)
FROM raw_orders WHERE STORE_KEY IS NOT NULL GROUP BY STORE_KEY
UNION ALL SELECT 'HUB_SUPPLIER', md5(CAST(SUPPLIER_ID AS VARCHAR)), NULL, CAST(min(CAST(LANDED_AT AS DATE)) + 1 AS TIMESTAMP)
FROM raw_products WHERE SUPPLIER_ID IS NOT NULL GROUP BY SUPPLIER_ID
UNION ALL SELECT 'LINK_ORDER_CUSTOMER', md5(CAST(ORDER_ID AS VARCHAR) || '|' || CAST(CUSTOMER_ID AS VARCHAR)), NULL,
       CAST(min(CAST(LANDED_AT AS DATE)) + 1 AS TIMESTAMP)
FROM raw_orders WHERE ORDER_ID IS NOT NULL AND CUSTOMER_ID IS NOT NULL GROUP BY ORDER_ID, CUSTOMER_ID
UNION ALL SELECT 'LINK_ORDER_PRODUCT', md5(CAST(ORDER_ID AS VARCHAR) || '|' || CAST(PRODUCT_ID AS VARCHAR)), NULL,
       CAST(min(CAST(LANDED_AT AS DATE)) + 1 AS TIMESTAMP)
FROM raw_orders WHERE ORDER_ID IS NOT NULL AND PRODUCT_ID IS NOT NULL GROUP BY ORDER_ID, PRODUCT_ID
UNION ALL SELECT 'SAT_CUSTOMER_DETAILS', ROW_KEY, HASHDIFF, CAST(min(d) + 1 AS TIMESTAMP) FROM (
  SELECT md5(CAST(CUSTOMER_ID AS VARCHAR)) AS ROW_KEY,
         md5(coalesce(FIRST_NAME, '') || '|' || coalesce(LAST_NAME, '') || '|' || coalesce(CUSTOMER_EMAIL, '') || '|' ||
             coalesce(CITY, '') || '|' || coalesce(COUNTRY, '')) AS HASHDIFF, CAST(LANDED_AT AS DATE) AS d
  FROM raw_customers WHERE CUSTOMER_ID IS NOT NULL) GROUP BY ROW_KEY, HASHDIFF
UNION ALL SELECT 'SAT_ORDER_DETAILS', ROW_KEY, HASHDIFF, CAST(min(d) + 1 AS TIMESTAMP) FROM (
  SELECT md5(CAST(ORDER_ID AS VARCHAR)) AS ROW_KEY,
         md5(coalesce(CAST(ORDER_DATE AS VARCHAR), '') || '|' || coalesce(CAST(TOTAL_PRICE AS VARCHAR), '') || '|' ||
             coalesce(ORDER_STATE, '')) AS HASHDIFF, CAST(LANDED_AT AS DATE) AS d
  FROM raw_orders WHERE ORDER_ID IS NOT NULL) GROUP BY ROW_KEY, HASHDIFF
