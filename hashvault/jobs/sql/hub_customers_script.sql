SELECT md5(CAST(CUSTOMER_ID AS VARCHAR)) AS HK_H_CUSTOMERS, CUSTOMER_ID,
       TIMESTAMP '2024-06-01 00:00:00' AS EFFECTIVE_TS, TIMESTAMP '2024-06-01 00:00:00' AS DWH_VALID_TS,
       'LAKE.LANDING.RAW_CUSTOMERS' AS DSS_RECORD_SOURCE
FROM (SELECT DISTINCT CUSTOMER_ID FROM raw_customers WHERE CUSTOMER_ID IS NOT NULL)
