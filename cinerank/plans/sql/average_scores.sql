WITH ratings AS (SELECT CAST(uid AS INT) AS uid, CAST(mid AS INT) AS mid, score FROM rating_log WHERE score IS NOT NULL),
catalog AS (SELECT DISTINCT CAST(mid AS INT) AS mid, regexp_replace(name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name, regexp_replace(genres, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS genres FROM movie_catalog),
names AS (SELECT DISTINCT mid, name FROM catalog),
stats AS (SELECT mid, count(*) AS count, sum(score) AS score_sum, sum(score) / count(*) AS avg FROM ratings GROUP BY mid)
SELECT s.mid, n.name, s.avg FROM stats s LEFT JOIN names n USING (mid)
