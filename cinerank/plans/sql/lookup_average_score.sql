WITH ratings AS (SELECT CAST(uid AS INT) AS uid, CAST(mid AS INT) AS mid, score FROM rating_log WHERE score IS NOT NULL),
catalog AS (SELECT DISTINCT CAST(mid AS INT) AS mid, regexp_replace(name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name, regexp_replace(genres, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS genres FROM movie_catalog),
names AS (SELECT DISTINCT mid, name FROM catalog),
stats AS (SELECT mid, count(*) AS count, sum(score) / count(*) AS avg FROM ratings GROUP BY mid),
counts AS (SELECT s.mid, n.name, s.count, s.avg FROM stats s LEFT JOIN names n USING (mid)),
req AS (SELECT req_id, route, arg,
  CASE WHEN regexp_matches(arg, '^-?[0-9]+$') THEN TRY_CAST(arg AS INTEGER) END AS id,
  CASE WHEN regexp_matches(regexp_replace(arg, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(arg, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS num
  FROM api_requests)
SELECT q.req_id, c.mid, c.name, c.avg FROM req q JOIN counts c ON q.id = c.mid WHERE q.route = 'avg'
