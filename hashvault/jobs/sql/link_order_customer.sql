SELECT md5(CAST(ORDER_ID AS VARCHAR) || '|' || CAST(CUSTOMER_ID AS VARCHAR)) AS HK_L_LINK_ORDER_CUSTOMER,
       md5(CAST(ORDER_ID AS VARCHAR)) AS HK_H_ORDER,
       md5(CAST(CUSTOMER_ID AS VARCHAR)) AS HK_H_CUSTOMER,
       ORDER_ID, CUSTOMER_ID,
       TIMESTAMP '2024-06-01 00:00:00' AS LOAD_TS, 'RAW_ORDERS' AS RECORD_SOURCE
FROM (SELECT DISTINCT ORDER_ID, CUSTOMER_ID FROM raw_orders
      WHERE ORDER_ID IS NOT NULL AND CUSTOMER_ID IS NOT NULL)
