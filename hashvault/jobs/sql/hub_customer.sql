SELECT md5(CAST(CUSTOMER_ID AS VARCHAR)) AS HK_H_HUB_CUSTOMER, CUSTOMER_ID,
       TIMESTAMP '2024-06-01 00:00:00' AS LOAD_TS, 'RAW_CUSTOMERS' AS RECORD_SOURCE
FROM (SELECT DISTINCT CUSTOMER_ID FROM raw_customers WHERE CUSTOMER_ID IS NOT NULL)
