WITH ratings AS (SELECT CAST(uid AS INT) AS uid, CAST(mid AS INT) AS mid, score FROM rating_log WHERE score IS NOT NULL),
side AS (SELECT *, CASE WHEN substr(md5('42:' || CAST(uid AS VARCHAR) || ':' || CAST(mid AS VARCHAR)), 1, 4) >= 'cccd' THEN 'test' ELSE 'train' END AS side FROM ratings)
SELECT s.uid, s.mid, s.score, list_dot_product(CAST(u.features AS DOUBLE[]), CAST(m.features AS DOUBLE[])) AS prediction
FROM side s JOIN user_factors u ON s.uid = u.uid JOIN movie_factors m ON s.mid = m.mid WHERE s.side = 'test'
