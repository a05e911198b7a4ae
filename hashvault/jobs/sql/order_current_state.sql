WITH h AS (SELECT *, md5(coalesce(CAST(ORDER_DATE AS VARCHAR), '') || '|' || coalesce(CAST(TOTAL_PRICE AS VARCHAR), '') || '|' ||
                        coalesce(ORDER_STATE, '')) AS HASHDIFF
           FROM raw_orders WHERE ORDER_ID IS NOT NULL)
SELECT ORDER_ID, ORDER_DATE, TOTAL_PRICE, ORDER_STATE, LANDED_AT,
       CAST((SELECT count(DISTINCT h2.HASHDIFF) FROM h h2 WHERE h2.ORDER_ID = h.ORDER_ID) AS BIGINT) AS STATES
FROM h
QUALIFY row_number() OVER (PARTITION BY ORDER_ID ORDER BY LANDED_AT DESC NULLS LAST, HASHDIFF DESC NULLS LAST) = 1
