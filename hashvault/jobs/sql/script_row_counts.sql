SELECT 'HUB_CUSTOMERS' AS TABLE_NAME, CAST(count(DISTINCT CUSTOMER_ID) AS BIGINT) AS ROWS
FROM raw_customers WHERE CUSTOMER_ID IS NOT NULL
UNION ALL
SELECT 'SAT_CUSTOMERS_DETAILS', CAST(count(*) AS BIGINT) FROM (
  SELECT DISTINCT md5(CAST(CUSTOMER_ID AS VARCHAR)),
         md5(coalesce(FIRST_NAME, '') || '|' || coalesce(LAST_NAME, '') || '|' ||
             coalesce(CUSTOMER_EMAIL, '') || '|' || coalesce(CITY, '') || '|' ||
             coalesce(COUNTRY, '') || '|' || coalesce(CAST(CREATED_DATE AS VARCHAR), ''))
  FROM raw_customers WHERE CUSTOMER_ID IS NOT NULL)
