WITH ratings AS (SELECT CAST(uid AS INT) AS uid, CAST(mid AS INT) AS mid, score FROM rating_log WHERE score IS NOT NULL),
catalog AS (SELECT DISTINCT CAST(mid AS INT) AS mid, regexp_replace(name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name, regexp_replace(genres, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS genres FROM movie_catalog),
names AS (SELECT DISTINCT mid, name FROM catalog),
stats AS (SELECT mid, count(*) AS count, sum(score) / count(*) AS avg FROM ratings GROUP BY mid),
counts AS (SELECT s.mid, n.name, s.count, s.avg FROM stats s LEFT JOIN names n USING (mid)),
labels AS (SELECT unnest(['Action', 'Adventure', 'Animation', 'Comedy', 'Crime', 'Documentary', 'Drama', 'Family', 'Fantasy', 'Foreign', 'History', 'Horror', 'Music', 'Mystery', 'Romance', 'Science', 'Tv', 'Thriller', 'War', 'Western']) AS genre),
matches AS (SELECT DISTINCT l.genre, c.mid, c.name FROM catalog c JOIN labels l ON contains(lower(c.genres), lower(l.genre))),
scored AS (SELECT m.genre, m.mid, m.name, s.avg AS score FROM matches m JOIN stats s USING (mid)),
gtop AS (SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY genre ORDER BY name DESC, mid ASC) AS INT) AS rank FROM scored) WHERE rank <= 10),
users AS (SELECT CAST(uid AS INT) AS uid, features FROM user_factors WHERE uid IN (SELECT uid FROM ratings)),
movies AS (SELECT CAST(mid AS INT) AS mid, features FROM movie_factors WHERE mid IN (SELECT mid FROM ratings)),
pairscore AS (SELECT u.uid, m.mid, list_dot_product(CAST(u.features AS DOUBLE[]), CAST(m.features AS DOUBLE[])) AS score FROM users u, movies m),
ranked AS (SELECT uid, CAST(row_number() OVER (PARTITION BY uid ORDER BY score DESC, mid ASC) AS INT) AS rank, mid, score FROM pairscore WHERE score > 0),
titles AS (SELECT mid, min(name) AS name FROM catalog GROUP BY mid),
recs AS (SELECT r.uid, r.rank, r.mid, t.name, r.score FROM ranked r LEFT JOIN titles t USING (mid) WHERE r.rank <= 20),
req AS (SELECT req_id, route, arg,
  CASE WHEN regexp_matches(arg, '^-?[0-9]+$') THEN TRY_CAST(arg AS INTEGER) END AS id,
  CASE WHEN regexp_matches(regexp_replace(arg, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(arg, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS num
  FROM api_requests),
valid AS (SELECT *, CASE WHEN route IN ('rate', 'avg', 'user', 'movie') THEN id IS NOT NULL
                        WHEN route = 'avg_score' THEN num IS NOT NULL
                        WHEN route = 'gtop' THEN arg IS NOT NULL ELSE false END AS ok FROM req),
hits AS (
  SELECT q.req_id, count(*) AS n FROM req q JOIN counts c ON q.id = c.mid WHERE q.route IN ('rate', 'avg') GROUP BY q.req_id
  UNION ALL SELECT q.req_id, least(count(*), 100) FROM req q JOIN counts c ON q.num = c.avg WHERE q.route = 'avg_score' GROUP BY q.req_id
  UNION ALL SELECT q.req_id, count(*) FROM req q JOIN gtop g ON q.arg = g.genre WHERE q.route = 'gtop' GROUP BY q.req_id
  UNION ALL SELECT q.req_id, count(*) FROM req q JOIN recs r ON q.id = r.uid WHERE q.route = 'user' GROUP BY q.req_id
  UNION ALL SELECT q.req_id, count(*) FROM req q JOIN catalog c ON q.id = c.mid WHERE q.route = 'movie' GROUP BY q.req_id)
SELECT v.req_id, v.route,
       CASE WHEN NOT v.ok THEN 'bad_request' WHEN coalesce(h.n, 0) = 0 THEN 'miss' ELSE 'ok' END AS status,
       CAST(CASE WHEN v.ok THEN coalesce(h.n, 0) ELSE 0 END AS BIGINT) AS n_results
FROM valid v LEFT JOIN hits h USING (req_id)
