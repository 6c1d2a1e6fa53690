WITH ratings AS (SELECT CAST(uid AS INT) AS uid, CAST(mid AS INT) AS mid, score FROM rating_log WHERE score IS NOT NULL),
pairs AS (SELECT DISTINCT uid, mid FROM ratings)
SELECT p.uid, p.mid, list_dot_product(CAST(u.features AS DOUBLE[]), CAST(m.features AS DOUBLE[])) AS prediction
FROM pairs p JOIN user_factors u ON p.uid = u.uid JOIN movie_factors m ON p.mid = m.mid
