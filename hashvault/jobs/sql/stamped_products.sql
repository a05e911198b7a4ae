SELECT PRODUCT_ID, SUPPLIER_ID, LANDED_AT,
       TIMESTAMP '2024-06-01 00:00:00' AS LOAD_TS, 'RAW_PRODUCTS' AS RECORD_SOURCE
FROM raw_products
