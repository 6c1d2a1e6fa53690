WITH lines AS (SELECT *, string_split(regexp_replace(mid || ',' || coalesce(name, '') || ',' || coalesce(genres, ''), ',+$', ''), ',') AS f FROM movie_catalog),
stored AS (SELECT CAST(mid AS INT) AS mid, len(f) >= 3 AS fits,
                  regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS n, regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS g,
                  regexp_replace(name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS right_name, regexp_replace(genres, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS right_genres FROM lines)
SELECT mid, CASE WHEN fits THEN n END AS name, CASE WHEN fits THEN g END AS genres, right_name, right_genres,
       CASE WHEN NOT fits THEN 'rejected' WHEN n IS DISTINCT FROM right_name OR g IS DISTINCT FROM right_genres THEN 'damaged' ELSE 'ok' END AS status
FROM stored
