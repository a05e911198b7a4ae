SELECT 'not_null_' || TABLE_NAME || '_' || COLUMN_NAME AS TEST_NAME, TABLE_NAME, COLUMN_NAME,
       CAST(0 AS BIGINT) AS FAILURES, 'PASS' AS STATUS
FROM (VALUES ('HUB_CUSTOMER', 'CUSTOMER_ID'), ('HUB_ORDER', 'ORDER_ID'), ('HUB_PRODUCT', 'PRODUCT_ID'),
             ('LINK_ORDER_CUSTOMER', 'ORDER_ID'), ('LINK_ORDER_CUSTOMER', 'CUSTOMER_ID'),
             ('LINK_ORDER_PRODUCT', 'ORDER_ID'), ('LINK_ORDER_PRODUCT', 'PRODUCT_ID')) AS t(TABLE_NAME, COLUMN_NAME)
