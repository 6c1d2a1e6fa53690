WITH catalog AS (SELECT DISTINCT CAST(mid AS INT) AS mid, regexp_replace(name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name, regexp_replace(genres, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS genres FROM movie_catalog),
req AS (SELECT req_id, route, arg,
  CASE WHEN regexp_matches(arg, '^-?[0-9]+$') THEN TRY_CAST(arg AS INTEGER) END AS id,
  CASE WHEN regexp_matches(regexp_replace(arg, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(arg, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS num
  FROM api_requests)
SELECT q.req_id, c.mid, c.name, c.genres FROM req q JOIN catalog c ON q.id = c.mid WHERE q.route = 'movie'
