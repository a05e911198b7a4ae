SELECT md5(CAST(SUPPLIER_ID AS VARCHAR)) AS HK_H_HUB_SUPPLIER, SUPPLIER_ID,
       TIMESTAMP '2024-06-01 00:00:00' AS LOAD_TS, 'RAW_PRODUCTS' AS RECORD_SOURCE
FROM (SELECT DISTINCT SUPPLIER_ID FROM raw_products WHERE SUPPLIER_ID IS NOT NULL)
