SELECT md5(CAST(ORDER_ID AS VARCHAR)) AS HK_H_HUB_ORDER, ORDER_ID,
       TIMESTAMP '2024-06-01 00:00:00' AS LOAD_TS, 'RAW_ORDERS' AS RECORD_SOURCE
FROM (SELECT DISTINCT ORDER_ID FROM raw_orders WHERE ORDER_ID IS NOT NULL)
