SELECT ORDER_ID, CUSTOMER_ID, PRODUCT_ID, STORE_KEY, ORDER_DATE, TOTAL_PRICE, ORDER_STATE, LANDED_AT
FROM raw_orders WHERE PRODUCT_ID IS NULL
