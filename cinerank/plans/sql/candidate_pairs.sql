WITH ratings AS (SELECT CAST(uid AS INT) AS uid, CAST(mid AS INT) AS mid, score FROM rating_log WHERE score IS NOT NULL),
cohort AS (SELECT * FROM ratings WHERE uid < 30800)
SELECT u.uid, m.mid FROM (SELECT DISTINCT uid FROM cohort) u, (SELECT DISTINCT mid FROM cohort) m
