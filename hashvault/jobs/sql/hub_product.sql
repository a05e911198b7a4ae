SELECT md5(CAST(PRODUCT_ID AS VARCHAR)) AS HK_H_HUB_PRODUCT, PRODUCT_ID,
       TIMESTAMP '2024-06-01 00:00:00' AS LOAD_TS, 'RAW_PRODUCTS' AS RECORD_SOURCE
FROM (SELECT DISTINCT PRODUCT_ID FROM raw_products WHERE PRODUCT_ID IS NOT NULL)
