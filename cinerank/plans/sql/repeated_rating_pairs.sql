WITH whole AS (SELECT uid, mid, score, rated_at, count(*) AS n FROM rating_log GROUP BY ALL)
SELECT uid, mid, CAST(sum(n) AS BIGINT) AS n_rows, CAST(sum(n) - count(*) AS BIGINT) AS n_exact,
       count(DISTINCT score) AS n_scores, min(score) AS min_score, max(score) AS max_score
FROM whole GROUP BY uid, mid HAVING sum(n) >= 2
