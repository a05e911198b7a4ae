SELECT 'HUB_STORE' AS TABLE_NAME, md5(STORE_KEY) AS ROW_KEY, CAST(NULL AS VARCHAR) AS HASHDIFF,
       CAST(count(DISTINCT STORE_KEY) AS BIGINT) AS VARIANTS
FROM raw_orders WHERE STORE_KEY IS NOT NULL GROUP BY 2 HAVING count(DISTINCT STORE_KEY) > 1
UNION ALL
SELECT 'SAT_CUSTOMER_DETAILS', ROW_KEY, HASHDIFF, CAST(count(*) AS BIGINT) FROM (
  SELECT DISTINCT md5(CAST(CUSTOMER_ID AS VARCHAR)) AS ROW_KEY,
         md5(coalesce(FIRST_NAME, '') || '|' || coalesce(LAST_NAME, '') || '|' || coalesce(CUSTOMER_EMAIL, '') || '|' ||
             coalesce(CITY, '') || '|' || coalesce(COUNTRY, '')) AS HASHDIFF,
         FIRST_NAME, LAST_NAME, CUSTOMER_EMAIL, CITY, COUNTRY
  FROM raw_customers WHERE CUSTOMER_ID IS NOT NULL) GROUP BY ROW_KEY, HASHDIFF HAVING count(*) > 1
UNION ALL
SELECT 'SAT_ORDER_DETAILS', ROW_KEY, HASHDIFF, CAST(count(*) AS BIGINT) FROM (
  SELECT DISTINCT md5(CAST(ORDER_ID AS VARCHAR)) AS ROW_KEY,
         md5(coalesce(CAST(ORDER_DATE AS VARCHAR), '') || '|' || coalesce(CAST(TOTAL_PRICE AS VARCHAR), '') || '|' ||
             coalesce(ORDER_STATE, '')) AS HASHDIFF,
         ORDER_DATE, TOTAL_PRICE, ORDER_STATE
  FROM raw_orders WHERE ORDER_ID IS NOT NULL) GROUP BY ROW_KEY, HASHDIFF HAVING count(*) > 1
