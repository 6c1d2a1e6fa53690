WITH movies AS (SELECT CAST(mid AS INT) AS mid, regexp_replace(name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name, regexp_replace(genres, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS genres
FROM movie_catalog),
ratings AS (WITH parsed AS (SELECT *, regexp_extract(regexp_replace(rated_at, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^([0-9]{4})([/-])([0-9]{1,2})([/-])([0-9]{1,2})( |$)', ['y', 's1', 'm', 's2', 'd']) AS p FROM rating_log),
dated AS (SELECT * EXCLUDE (p), CASE WHEN p.y <> '' AND p.s1 = p.s2 THEN epoch_ms(CAST(TRY_CAST(p.y || '-' || lpad(p.m, 2, '0') || '-' || lpad(p.d, 2, '0') AS DATE) AS TIMESTAMP) AT TIME ZONE 'America/New_York') END AS timestamp FROM parsed)
SELECT CAST(uid AS INT) AS uid, CAST(mid AS INT) AS mid, score, timestamp FROM dated
WHERE score IS NOT NULL AND timestamp IS NOT NULL),
tags AS (WITH parsed AS (SELECT *, regexp_extract(regexp_replace(tagged_at, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^([0-9]{4})([/-])([0-9]{1,2})([/-])([0-9]{1,2})( |$)', ['y', 's1', 'm', 's2', 'd']) AS p FROM tag_log),
dated AS (SELECT * EXCLUDE (p), CASE WHEN p.y <> '' AND p.s1 = p.s2 THEN epoch_ms(CAST(TRY_CAST(p.y || '-' || lpad(p.m, 2, '0') || '-' || lpad(p.d, 2, '0') AS DATE) AS TIMESTAMP) AT TIME ZONE 'America/New_York') END AS timestamp FROM parsed)
SELECT CAST(uid AS INT) AS uid, CAST(mid AS INT) AS mid, regexp_replace(replace(tag, ',', ' '), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tag, timestamp
FROM dated WHERE timestamp IS NOT NULL)
SELECT 'movies' AS source, CAST(NULL AS INT) AS uid, mid, name, genres, CAST(NULL AS VARCHAR) AS tag, CAST(NULL AS DOUBLE) AS score, CAST(NULL AS BIGINT) AS timestamp FROM movies
UNION ALL SELECT 'ratings', uid, mid, NULL, NULL, NULL, score, timestamp FROM ratings
UNION ALL SELECT 'tags', uid, mid, NULL, NULL, tag, NULL, timestamp FROM tags
