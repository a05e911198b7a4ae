SELECT 'HUB_CUSTOMER' AS TABLE_NAME, md5(CAST(CUSTOMER_ID AS VARCHAR)) AS ROW_KEY, min(LANDED_AT) AS FIRST_LANDED_AT
FROM raw_customers WHERE CUSTOMER_ID IS NOT NULL GROUP BY CUSTOMER_ID
UNION ALL SELECT 'HUB_ORDER', md5(CAST(ORDER_ID AS VARCHAR)), min(LANDED_AT) FROM raw_orders WHERE ORDER_ID IS NOT NULL GROUP BY ORDER_ID
UNION ALL SELECT 'HUB_PRODUCT', md5(CAST(PRODUCT_ID AS VARCHAR)), min(LANDED_AT) FROM raw_products WHERE PRODUCT_ID IS NOT NULL GROUP BY PRODUCT_ID
UNION ALL SELECT 'HUB_STORE', md5(STORE_KEY), min(LANDED_AT) FROM raw_orders WHERE STORE_KEY IS NOT NULL GROUP BY STORE_KEY
UNION ALL SELECT 'HUB_SUPPLIER', md5(CAST(SUPPLIER_ID AS VARCHAR)), min(LANDED_AT) FROM raw_products WHERE SUPPLIER_ID IS NOT NULL GROUP BY SUPPLIER_ID
