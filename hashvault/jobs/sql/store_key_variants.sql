WITH v AS (SELECT STORE_KEY, CAST(count(*) AS BIGINT) AS ROWS,
                  lower(regexp_replace(STORE_KEY, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}]+$', '', 'g')) AS NORMALIZED_KEY
           FROM raw_orders WHERE STORE_KEY IS NOT NULL GROUP BY STORE_KEY)
SELECT NORMALIZED_KEY, STORE_KEY, ROWS FROM v
WHERE NORMALIZED_KEY IN (SELECT NORMALIZED_KEY FROM v GROUP BY NORMALIZED_KEY HAVING count(*) > 1)
