SELECT ORDER_ID, CUSTOMER_ID,
       md5(coalesce(CAST(ORDER_ID AS VARCHAR), '') || '|' || coalesce(CAST(CUSTOMER_ID AS VARCHAR), '')) AS HK
FROM raw_orders
