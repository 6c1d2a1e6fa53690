WITH ratings AS (SELECT CAST(uid AS INT) AS uid, CAST(mid AS INT) AS mid, score FROM rating_log WHERE score IS NOT NULL),
users AS (SELECT CAST(uid AS INT) AS uid, features FROM user_factors WHERE uid IN (SELECT uid FROM ratings)),
movies AS (SELECT CAST(mid AS INT) AS mid, features FROM movie_factors WHERE mid IN (SELECT mid FROM ratings)),
scored AS (SELECT u.uid, m.mid, list_dot_product(CAST(u.features AS DOUBLE[]), CAST(m.features AS DOUBLE[])) AS score FROM users u, movies m),
ranked AS (SELECT uid, CAST(row_number() OVER (PARTITION BY uid ORDER BY score DESC, mid ASC) AS INT) AS rank, mid, score FROM scored WHERE score > 0),
topk AS (SELECT * FROM ranked WHERE rank <= 20)
SELECT uid, rank, mid, score FROM topk
