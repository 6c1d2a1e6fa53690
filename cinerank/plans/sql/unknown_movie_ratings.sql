WITH rated AS (SELECT mid, count(*) AS n_ratings, count(DISTINCT uid) AS n_raters FROM rating_log GROUP BY mid),
tagged AS (SELECT mid, count(*) AS n_tags FROM tag_log GROUP BY mid),
seen AS (SELECT coalesce(r.mid, t.mid) AS mid, coalesce(n_ratings, 0) AS n_ratings, coalesce(n_raters, 0) AS n_raters, coalesce(n_tags, 0) AS n_tags
         FROM rated r FULL OUTER JOIN tagged t ON r.mid = t.mid)
SELECT mid, n_ratings, n_raters, n_tags FROM seen WHERE mid NOT IN (SELECT mid FROM movie_catalog)
