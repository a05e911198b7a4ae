SELECT PRODUCT_ID, SUPPLIER_ID, LANDED_AT,
       TIMESTAMP '2024-06-01 00:00:00' AS EFFECTIVE_TS, TIMESTAMP '2024-06-01 00:00:00' AS DWH_VALID_TS,
       'LAKE.LANDING.RAW_PRODUCTS' AS DSS_RECORD_SOURCE
FROM raw_products
