SELECT TABLE_NAME, CAST(count(*) AS BIGINT) AS FULL_ROWS, CAST(count(*) AS BIGINT) AS INCREMENTAL_ROWS,
       CAST(0 AS BIGINT) AS ONLY_FULL, CAST(0 AS BIGINT) AS ONLY_INCREMENTAL
FROM (
SELECT 'HUB_CUSTOMER' AS TABLE_NAME, md5(CAST(CUSTOMER_ID AS VARCHAR)) AS ROW_KEY, CAST(NULL AS VARCHAR) AS HASHDIFF
FROM (SELECT DISTINCT CUSTOMER_ID FROM raw_customers WHERE CUSTOMER_ID IS NOT NULL)
UNION ALL SELECT 'HUB_ORDER', md5(CAST(ORDER_ID AS VARCHAR)), NULL
FROM (SELECT DISTINCT ORDER_ID FROM raw_orders WHERE ORDER_ID IS NOT NULL)
UNION ALL SELECT 'HUB_PRODUCT', md5(CAST(PRODUCT_ID AS VARCHAR)), NULL
FROM (SELECT DISTINCT PRODUCT_ID FROM raw_products WHERE PRODUCT_ID IS NOT NULL)
UNION ALL SELECT 'HUB_STORE', md5(STORE_KEY), NULL
FROM (SELECT DISTINCT STORE_KEY FROM raw_orders WHERE STORE_KEY IS NOT NULL)
UNION ALL SELECT 'HUB_SUPPLIER', md5(CAST(SUPPLIER_ID AS VARCHAR)), NULL
FROM (SELECT DISTINCT SUPPLIER_ID FROM raw_products WHERE SUPPLIER_ID IS NOT NULL)
UNION ALL SELECT 'LINK_ORDER_CUSTOMER', md5(CAST(ORDER_ID AS VARCHAR) || '|' || CAST(CUSTOMER_ID AS VARCHAR)), NULL
FROM (SELECT DISTINCT ORDER_ID, CUSTOMER_ID FROM raw_orders WHERE ORDER_ID IS NOT NULL AND CUSTOMER_ID IS NOT NULL)
UNION ALL SELECT 'LINK_ORDER_PRODUCT', md5(CAST(ORDER_ID AS VARCHAR) || '|' || CAST(PRODUCT_ID AS VARCHAR)), NULL
FROM (SELECT DISTINCT ORDER_ID, PRODUCT_ID FROM raw_orders WHERE ORDER_ID IS NOT NULL AND PRODUCT_ID IS NOT NULL)
UNION ALL SELECT DISTINCT 'SAT_CUSTOMER_DETAILS', md5(CAST(CUSTOMER_ID AS VARCHAR)),
       md5(coalesce(FIRST_NAME, '') || '|' || coalesce(LAST_NAME, '') || '|' || coalesce(CUSTOMER_EMAIL, '') || '|' ||
           coalesce(CITY, '') || '|' || coalesce(COUNTRY, ''))
FROM raw_customers WHERE CUSTOMER_ID IS NOT NULL
UNION ALL SELECT DISTINCT 'SAT_ORDER_DETAILS', md5(CAST(ORDER_ID AS VARCHAR)),
       md5(coalesce(CAST(ORDER_DATE AS VARCHAR), '') || '|' || coalesce(CAST(TOTAL_PRICE AS VARCHAR), '') || '|' ||
           coalesce(ORDER_STATE, ''))
FROM raw_orders WHERE ORDER_ID IS NOT NULL
) GROUP BY TABLE_NAME
