SELECT HK_H_USER, HASHDIFF, EVENT_TYPE, FIRST_TS,
       TIMESTAMP '2024-02-01 00:00:00' AS LOAD_TS, 'EVENTS' AS RECORD_SOURCE
FROM (
  SELECT md5(CAST(user_id AS VARCHAR)) AS HK_H_USER, md5(coalesce(event_type, '')) AS HASHDIFF,
         event_type AS EVENT_TYPE, ts AS FIRST_TS
  FROM events WHERE user_id IS NOT NULL)
QUALIFY row_number() OVER (
  PARTITION BY HK_H_USER, HASHDIFF ORDER BY FIRST_TS ASC NULLS LAST, EVENT_TYPE ASC NULLS LAST) = 1
