WITH l AS (SELECT PRODUCT_ID, CAST(count(*) AS BIGINT) AS ORDERS FROM (
             SELECT DISTINCT ORDER_ID, PRODUCT_ID FROM raw_orders WHERE ORDER_ID IS NOT NULL AND PRODUCT_ID IS NOT NULL)
           GROUP BY PRODUCT_ID),
     h AS (SELECT DISTINCT PRODUCT_ID FROM raw_products WHERE PRODUCT_ID IS NOT NULL)
SELECT coalesce(l.PRODUCT_ID, h.PRODUCT_ID) AS PRODUCT_ID, coalesce(l.ORDERS, 0) AS ORDERS,
       h.PRODUCT_ID IS NOT NULL AS IN_HUB
FROM l FULL OUTER JOIN h ON l.PRODUCT_ID = h.PRODUCT_ID
