SELECT md5(CAST(CUSTOMER_ID AS VARCHAR)) AS HK_H_CUSTOMERS, CUSTOMER_ID,
       'LAKE.LANDING.RAW_CUSTOMERS' AS DSS_RECORD_SOURCE
FROM (SELECT DISTINCT CUSTOMER_ID FROM raw_customers WHERE CUSTOMER_ID IS NOT NULL)
