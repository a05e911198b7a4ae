SELECT CUSTOMER_ID, HASHDIFF, FIRST_NAME, LAST_NAME, CUSTOMER_EMAIL, CITY, COUNTRY, CREATED_DATE, LANDED_AT FROM (
  SELECT *, md5(coalesce(FIRST_NAME, '') || '|' || coalesce(LAST_NAME, '') || '|' || coalesce(CUSTOMER_EMAIL, '') || '|' ||
                coalesce(CITY, '') || '|' || coalesce(COUNTRY, '')) AS HASHDIFF
  FROM raw_customers WHERE CUSTOMER_ID IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY CUSTOMER_ID
        ORDER BY LANDED_AT DESC NULLS LAST, HASHDIFF DESC NULLS LAST, FIRST_NAME ASC NULLS LAST, LAST_NAME ASC NULLS LAST,
                 CUSTOMER_EMAIL ASC NULLS LAST, CITY ASC NULLS LAST, COUNTRY ASC NULLS LAST, CREATED_DATE ASC NULLS LAST) = 1
