SELECT CAST(mid AS INT) AS mid, count(*) AS count, sum(score) AS score_sum, sum(score) / count(*) AS avg
FROM rating_log WHERE score IS NOT NULL GROUP BY mid
