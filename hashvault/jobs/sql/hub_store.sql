SELECT md5(STORE_KEY) AS HK_H_HUB_STORE, STORE_KEY,
       TIMESTAMP '2024-06-01 00:00:00' AS LOAD_TS, 'RAW_ORDERS' AS RECORD_SOURCE
FROM (SELECT DISTINCT STORE_KEY FROM raw_orders WHERE STORE_KEY IS NOT NULL)
