WITH ratings AS (SELECT CAST(uid AS INT) AS uid, CAST(mid AS INT) AS mid, score FROM rating_log WHERE score IS NOT NULL),
catalog AS (SELECT DISTINCT CAST(mid AS INT) AS mid, regexp_replace(name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name, regexp_replace(genres, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS genres FROM movie_catalog),
users AS (SELECT CAST(uid AS INT) AS uid, features FROM user_factors WHERE uid IN (SELECT uid FROM ratings)),
movies AS (SELECT CAST(mid AS INT) AS mid, features FROM movie_factors WHERE mid IN (SELECT mid FROM ratings)),
pairscore AS (SELECT u.uid, m.mid, list_dot_product(CAST(u.features AS DOUBLE[]), CAST(m.features AS DOUBLE[])) AS score FROM users u, movies m),
ranked AS (SELECT uid, CAST(row_number() OVER (PARTITION BY uid ORDER BY score DESC, mid ASC) AS INT) AS rank, mid, score FROM pairscore WHERE score > 0),
titles AS (SELECT mid, min(name) AS name FROM catalog GROUP BY mid),
recs AS (SELECT r.uid, r.rank, r.mid, t.name, r.score FROM ranked r LEFT JOIN titles t USING (mid) WHERE r.rank <= 20),
req AS (SELECT req_id, route, arg,
  CASE WHEN regexp_matches(arg, '^-?[0-9]+$') THEN TRY_CAST(arg AS INTEGER) END AS id,
  CASE WHEN regexp_matches(regexp_replace(arg, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(arg, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS num
  FROM api_requests)
SELECT q.req_id, r.rank, r.mid, r.name, r.score FROM req q JOIN recs r ON q.id = r.uid WHERE q.route = 'user'
