WITH parsed AS (SELECT *, regexp_extract(regexp_replace(rated_at, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^([0-9]{4})([/-])([0-9]{1,2})([/-])([0-9]{1,2})( |$)', ['y', 's1', 'm', 's2', 'd']) AS p FROM rating_log),
dated AS (SELECT * EXCLUDE (p), CASE WHEN p.y <> '' AND p.s1 = p.s2 THEN epoch_ms(CAST(TRY_CAST(p.y || '-' || lpad(p.m, 2, '0') || '-' || lpad(p.d, 2, '0') AS DATE) AS TIMESTAMP) AT TIME ZONE 'America/New_York') END AS timestamp FROM parsed),
tparsed AS (SELECT *, regexp_extract(regexp_replace(tagged_at, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^([0-9]{4})([/-])([0-9]{1,2})([/-])([0-9]{1,2})( |$)', ['y', 's1', 'm', 's2', 'd']) AS p FROM tag_log),
tdated AS (SELECT CASE WHEN p.y <> '' AND p.s1 = p.s2 THEN TRY_CAST(p.y || '-' || lpad(p.m, 2, '0') || '-' || lpad(p.d, 2, '0') AS DATE) END AS day FROM tparsed)
SELECT 'movies' AS table_name, count(*) AS rows, CAST(0 AS BIGINT) AS quarantined FROM movie_catalog
UNION ALL
SELECT 'ratings', count(*) FILTER (WHERE score IS NOT NULL AND timestamp IS NOT NULL), count(*) FILTER (WHERE score IS NULL OR timestamp IS NULL) FROM dated
UNION ALL
SELECT 'tags', count(*) FILTER (WHERE day IS NOT NULL), count(*) FILTER (WHERE day IS NULL) FROM tdated
