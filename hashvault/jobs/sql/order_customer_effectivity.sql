WITH r AS (
  SELECT DISTINCT ORDER_ID, CUSTOMER_ID,
         md5(CAST(ORDER_ID AS VARCHAR) || '|' || CAST(CUSTOMER_ID AS VARCHAR)) AS HK_L_LINK_ORDER_CUSTOMER, LANDED_AT
  FROM raw_orders WHERE ORDER_ID IS NOT NULL AND CUSTOMER_ID IS NOT NULL),
c AS (
  SELECT * FROM (SELECT *, lag(HK_L_LINK_ORDER_CUSTOMER) OVER (
                   PARTITION BY ORDER_ID ORDER BY LANDED_AT, HK_L_LINK_ORDER_CUSTOMER) AS prev FROM r)
  WHERE prev IS NULL OR prev <> HK_L_LINK_ORDER_CUSTOMER)
SELECT HK_L_LINK_ORDER_CUSTOMER, ORDER_ID, CUSTOMER_ID, LANDED_AT AS EFFECTIVE_FROM,
       lead(LANDED_AT) OVER (PARTITION BY ORDER_ID ORDER BY LANDED_AT, HK_L_LINK_ORDER_CUSTOMER) AS EFFECTIVE_TO,
       lead(LANDED_AT) OVER (PARTITION BY ORDER_ID ORDER BY LANDED_AT, HK_L_LINK_ORDER_CUSTOMER) IS NULL AS IS_CURRENT
FROM c
