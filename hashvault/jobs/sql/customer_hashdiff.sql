SELECT CUSTOMER_ID, LANDED_AT,
       md5(coalesce(FIRST_NAME, '') || '|' || coalesce(LAST_NAME, '') || '|' ||
           coalesce(CUSTOMER_EMAIL, '') || '|' || coalesce(CITY, '') || '|' ||
           coalesce(COUNTRY, '') || '|' || coalesce(CAST(CREATED_DATE AS VARCHAR), '')) AS HASHDIFF
FROM raw_customers
