WITH rating_counts AS (WITH ratings AS (SELECT CAST(uid AS INT) AS uid, CAST(mid AS INT) AS mid, score FROM rating_log WHERE score IS NOT NULL),
catalog AS (SELECT DISTINCT CAST(mid AS INT) AS mid, regexp_replace(name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name, regexp_replace(genres, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS genres FROM movie_catalog),
names AS (SELECT DISTINCT mid, name FROM catalog),
stats AS (SELECT mid, count(*) AS count, sum(score) AS score_sum, sum(score) / count(*) AS avg FROM ratings GROUP BY mid)
SELECT s.mid, n.name, s.count FROM stats s LEFT JOIN names n USING (mid)),
average_scores AS (WITH ratings AS (SELECT CAST(uid AS INT) AS uid, CAST(mid AS INT) AS mid, score FROM rating_log WHERE score IS NOT NULL),
catalog AS (SELECT DISTINCT CAST(mid AS INT) AS mid, regexp_replace(name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name, regexp_replace(genres, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS genres FROM movie_catalog),
names AS (SELECT DISTINCT mid, name FROM catalog),
stats AS (SELECT mid, count(*) AS count, sum(score) AS score_sum, sum(score) / count(*) AS avg FROM ratings GROUP BY mid)
SELECT s.mid, n.name, s.avg FROM stats s LEFT JOIN names n USING (mid)),
genre_top AS (WITH ranked AS (
  WITH ratings AS (SELECT CAST(uid AS INT) AS uid, CAST(mid AS INT) AS mid, score FROM rating_log WHERE score IS NOT NULL),
  catalog AS (SELECT DISTINCT CAST(mid AS INT) AS mid, regexp_replace(name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name, regexp_replace(genres, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS genres FROM movie_catalog),
  stats AS (SELECT mid, sum(score) / count(*) AS avg FROM ratings GROUP BY mid),
  labels AS (SELECT unnest(['Action', 'Adventure', 'Animation', 'Comedy', 'Crime', 'Documentary', 'Drama', 'Family', 'Fantasy', 'Foreign', 'History', 'Horror', 'Music', 'Mystery', 'Romance', 'Science', 'Tv', 'Thriller', 'War', 'Western']) AS genre),
  matches AS (SELECT DISTINCT l.genre, c.mid, c.name FROM catalog c JOIN labels l ON contains(lower(c.genres), lower(l.genre))),
  scored AS (SELECT m.genre, m.mid, m.name, s.avg AS score FROM matches m JOIN stats s USING (mid))
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY name DESC, mid ASC) AS rank FROM scored
)
SELECT genre AS genres, list({'mid': mid, 'name': name, 'score': score} ORDER BY rank) AS recs
FROM ranked WHERE rank <= 10 GROUP BY genre),
user_recs AS (WITH ratings AS (SELECT CAST(uid AS INT) AS uid, CAST(mid AS INT) AS mid, score FROM rating_log WHERE score IS NOT NULL),
users AS (SELECT CAST(uid AS INT) AS uid, features FROM user_factors WHERE uid IN (SELECT uid FROM ratings)),
movies AS (SELECT CAST(mid AS INT) AS mid, features FROM movie_factors WHERE mid IN (SELECT mid FROM ratings)),
scored AS (SELECT u.uid, m.mid, list_dot_product(CAST(u.features AS DOUBLE[]), CAST(m.features AS DOUBLE[])) AS score FROM users u, movies m),
ranked AS (SELECT uid, CAST(row_number() OVER (PARTITION BY uid ORDER BY score DESC, mid ASC) AS INT) AS rank, mid, score FROM scored WHERE score > 0),
topk AS (SELECT * FROM ranked WHERE rank <= 20)
SELECT uid, list({'mid': mid, 'score': score} ORDER BY rank) AS recs FROM topk GROUP BY uid),
lost AS (SELECT DISTINCT uid FROM (SELECT uid, unnest(recs).mid AS mid FROM user_recs) WHERE mid NOT IN (SELECT mid FROM movie_catalog WHERE genres IS NOT NULL)),
flagged AS (
  SELECT 'rating_counts' AS table_name, CAST(mid AS VARCHAR) AS record, name, CASE WHEN name IS NULL THEN 'missing_name' END AS reason FROM rating_counts
  UNION ALL SELECT 'average_scores', CAST(mid AS VARCHAR), name, CASE WHEN name IS NULL THEN 'missing_name' END FROM average_scores
  UNION ALL SELECT 'genre_top', genres, NULL, NULL FROM genre_top
  UNION ALL SELECT 'user_recs', CAST(uid AS VARCHAR), NULL, CASE WHEN uid IN (SELECT uid FROM lost) THEN 'unreadable_movie' END FROM user_recs)
SELECT table_name, record, name, reason IS NULL AS is_valid, reason FROM flagged
