WITH r AS (
  SELECT ORDER_ID,
         md5(coalesce(CAST(ORDER_DATE AS VARCHAR), '') || '|' || coalesce(CAST(TOTAL_PRICE AS VARCHAR), '') || '|' ||
             coalesce(ORDER_STATE, '')) AS HASHDIFF, ORDER_DATE, TOTAL_PRICE, ORDER_STATE, LANDED_AT
  FROM raw_orders WHERE ORDER_ID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ORDER_ID, LANDED_AT, HASHDIFF
          ORDER BY ORDER_DATE ASC NULLS LAST, TOTAL_PRICE ASC NULLS LAST, ORDER_STATE ASC NULLS LAST) = 1),
c AS (
  SELECT * FROM (SELECT *, lag(HASHDIFF) OVER (PARTITION BY ORDER_ID ORDER BY LANDED_AT, HASHDIFF) AS prev FROM r)
  WHERE prev IS NULL OR prev <> HASHDIFF),
t AS (
  SELECT ORDER_ID, HASHDIFF, ORDER_DATE, TOTAL_PRICE, ORDER_STATE, LANDED_AT AS VALID_FROM,
         lead(LANDED_AT) OVER (PARTITION BY ORDER_ID ORDER BY LANDED_AT, HASHDIFF) AS VALID_TO
  FROM c),
s AS (
  SELECT CAST(m AS TIMESTAMP) AS SNAPSHOT_TS
  FROM (SELECT range AS m FROM range(
          CAST(date_trunc('month', (SELECT min(LANDED_AT) FROM raw_orders)) AS TIMESTAMP),
          CAST((SELECT max(LANDED_AT) FROM raw_orders) AS TIMESTAMP) + INTERVAL 1 MICROSECOND,
          INTERVAL 1 MONTH)))
SELECT t.ORDER_ID, s.SNAPSHOT_TS, t.HASHDIFF, t.ORDER_DATE, t.TOTAL_PRICE, t.ORDER_STATE
FROM t JOIN s ON t.VALID_FROM <= s.SNAPSHOT_TS AND (t.VALID_TO IS NULL OR s.SNAPSHOT_TS < t.VALID_TO)
