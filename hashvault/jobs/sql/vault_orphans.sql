WITH hc AS (SELECT DISTINCT md5(CAST(CUSTOMER_ID AS VARCHAR)) AS k FROM raw_customers WHERE CUSTOMER_ID IS NOT NULL),
     ho AS (SELECT DISTINCT md5(CAST(ORDER_ID AS VARCHAR)) AS k FROM raw_orders WHERE ORDER_ID IS NOT NULL),
     hp AS (SELECT DISTINCT md5(CAST(PRODUCT_ID AS VARCHAR)) AS k FROM raw_products WHERE PRODUCT_ID IS NOT NULL),
     loc AS (SELECT DISTINCT md5(CAST(ORDER_ID AS VARCHAR)) AS o, md5(CAST(CUSTOMER_ID AS VARCHAR)) AS c
             FROM raw_orders WHERE ORDER_ID IS NOT NULL AND CUSTOMER_ID IS NOT NULL),
     lop AS (SELECT DISTINCT md5(CAST(ORDER_ID AS VARCHAR)) AS o, md5(CAST(PRODUCT_ID AS VARCHAR)) AS p
             FROM raw_orders WHERE ORDER_ID IS NOT NULL AND PRODUCT_ID IS NOT NULL)
SELECT 'LINK_ORDER_CUSTOMER' AS TABLE_NAME, 'HK_H_ORDER' AS COLUMN_NAME, 'HUB_ORDER' AS HUB_NAME,
       CAST((SELECT count(DISTINCT o) FROM loc WHERE o NOT IN (SELECT k FROM ho)) AS BIGINT) AS ORPHANS
UNION ALL SELECT 'LINK_ORDER_CUSTOMER', 'HK_H_CUSTOMER', 'HUB_CUSTOMER',
       CAST((SELECT count(DISTINCT c) FROM loc WHERE c NOT IN (SELECT k FROM hc)) AS BIGINT)
UNION ALL SELECT 'LINK_ORDER_PRODUCT', 'HK_H_ORDER', 'HUB_ORDER',
       CAST((SELECT count(DISTINCT o) FROM lop WHERE o NOT IN (SELECT k FROM ho)) AS BIGINT)
UNION ALL SELECT 'LINK_ORDER_PRODUCT', 'HK_H_PRODUCT', 'HUB_PRODUCT',
       CAST((SELECT count(DISTINCT p) FROM lop WHERE p NOT IN (SELECT k FROM hp)) AS BIGINT)
UNION ALL SELECT 'SAT_CUSTOMER_DETAILS', 'HK_H_HUB_CUSTOMER', 'HUB_CUSTOMER', CAST(0 AS BIGINT)
UNION ALL SELECT 'SAT_ORDER_DETAILS', 'HK_H_HUB_ORDER', 'HUB_ORDER', CAST(0 AS BIGINT)
