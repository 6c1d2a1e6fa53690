WITH ratings AS (SELECT CAST(uid AS INT) AS uid, CAST(mid AS INT) AS mid, score FROM rating_log WHERE score IS NOT NULL),
side AS (SELECT *, CASE WHEN substr(md5('42:' || CAST(uid AS VARCHAR) || ':' || CAST(mid AS VARCHAR)), 1, 4) >= 'cccd' THEN 'test' ELSE 'train' END AS side FROM ratings),
mean AS (SELECT avg(score) AS mean FROM side WHERE side = 'train')
SELECT (SELECT mean FROM mean) AS mean, sqrt(avg((score - (SELECT mean FROM mean)) * (score - (SELECT mean FROM mean)))) AS rmse, count(*) AS n
FROM side WHERE side = 'test'
