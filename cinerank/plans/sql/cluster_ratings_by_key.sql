WITH parsed AS (SELECT *, regexp_extract(regexp_replace(rated_at, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^([0-9]{4})([/-])([0-9]{1,2})([/-])([0-9]{1,2})( |$)', ['y', 's1', 'm', 's2', 'd']) AS p FROM rating_log),
dated AS (SELECT * EXCLUDE (p), CASE WHEN p.y <> '' AND p.s1 = p.s2 THEN epoch_ms(CAST(TRY_CAST(p.y || '-' || lpad(p.m, 2, '0') || '-' || lpad(p.d, 2, '0') AS DATE) AS TIMESTAMP) AT TIME ZONE 'America/New_York') END AS timestamp FROM parsed)
SELECT CAST(uid AS INT) AS uid, CAST(mid AS INT) AS mid, score, timestamp FROM dated
WHERE score IS NOT NULL AND timestamp IS NOT NULL
