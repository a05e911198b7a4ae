WITH l AS (SELECT DISTINCT ORDER_ID, CUSTOMER_ID FROM raw_orders WHERE ORDER_ID IS NOT NULL AND CUSTOMER_ID IS NOT NULL),
     s AS (SELECT md5(CAST(ORDER_ID AS VARCHAR)) AS HK, HASHDIFF, ORDER_DATE, TOTAL_PRICE, ORDER_STATE FROM (
             SELECT ORDER_ID, md5(coalesce(CAST(ORDER_DATE AS VARCHAR), '') || '|' || coalesce(CAST(TOTAL_PRICE AS VARCHAR), '') || '|' ||
                    coalesce(ORDER_STATE, '')) AS HASHDIFF, ORDER_DATE, TOTAL_PRICE, ORDER_STATE
             FROM raw_orders WHERE ORDER_ID IS NOT NULL)
           QUALIFY row_number() OVER (PARTITION BY ORDER_ID, HASHDIFF
                   ORDER BY ORDER_DATE ASC NULLS LAST, TOTAL_PRICE ASC NULLS LAST, ORDER_STATE ASC NULLS LAST) = 1),
     hc AS (SELECT DISTINCT CUSTOMER_ID FROM raw_customers WHERE CUSTOMER_ID IS NOT NULL)
SELECT md5(CAST(l.ORDER_ID AS VARCHAR) || '|' || CAST(l.CUSTOMER_ID AS VARCHAR)) AS HK_L_LINK_ORDER_CUSTOMER,
       s.HASHDIFF, l.ORDER_ID, l.CUSTOMER_ID, s.ORDER_DATE, s.TOTAL_PRICE, s.ORDER_STATE,
       l.CUSTOMER_ID IN (SELECT CUSTOMER_ID FROM hc) AS CUSTOMER_KNOWN
FROM l JOIN s ON md5(CAST(l.ORDER_ID AS VARCHAR)) = s.HK
