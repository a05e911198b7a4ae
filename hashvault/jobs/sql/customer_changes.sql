WITH r AS (
  SELECT md5(CAST(CUSTOMER_ID AS VARCHAR)) AS HK_H_HUB_CUSTOMER,
         md5(coalesce(FIRST_NAME, '') || '|' || coalesce(LAST_NAME, '') || '|' || coalesce(CUSTOMER_EMAIL, '') || '|' ||
             coalesce(CITY, '') || '|' || coalesce(COUNTRY, '')) AS HASHDIFF,
         LANDED_AT AS EFFECTIVE_FROM, FIRST_NAME, LAST_NAME, CUSTOMER_EMAIL, CITY, COUNTRY
  FROM raw_customers WHERE CUSTOMER_ID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CUSTOMER_ID, LANDED_AT, HASHDIFF
          ORDER BY FIRST_NAME ASC NULLS LAST, LAST_NAME ASC NULLS LAST, CUSTOMER_EMAIL ASC NULLS LAST,
                   CITY ASC NULLS LAST, COUNTRY ASC NULLS LAST) = 1)
SELECT HK_H_HUB_CUSTOMER, HASHDIFF, EFFECTIVE_FROM, FIRST_NAME, LAST_NAME, CUSTOMER_EMAIL, CITY, COUNTRY FROM (
  SELECT *, lag(HASHDIFF) OVER (PARTITION BY HK_H_HUB_CUSTOMER ORDER BY EFFECTIVE_FROM, HASHDIFF) AS prev FROM r)
WHERE prev IS NULL OR prev <> HASHDIFF
