WITH parsed AS (SELECT *, regexp_extract(regexp_replace(rated_at, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^([0-9]{4})([/-])([0-9]{1,2})([/-])([0-9]{1,2})( |$)', ['y', 's1', 'm', 's2', 'd']) AS p FROM rating_log),
ratings AS (SELECT CAST(mid AS INT) AS mid, score FROM parsed
  WHERE score IS NOT NULL AND p.y <> '' AND p.s1 = p.s2 AND TRY_CAST(p.y || '-' || lpad(p.m, 2, '0') || '-' || lpad(p.d, 2, '0') AS DATE) IS NOT NULL),
catalog AS (SELECT DISTINCT CAST(mid AS INT) AS mid, regexp_replace(name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name, regexp_replace(genres, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS genres FROM movie_catalog),
names AS (SELECT DISTINCT mid, name FROM catalog),
stats AS (SELECT mid, sum(score) / count(*) AS avg FROM ratings GROUP BY mid),
labels AS (SELECT unnest(['Action', 'Adventure', 'Animation', 'Comedy', 'Crime', 'Documentary', 'Drama', 'Family', 'Fantasy', 'Foreign', 'History', 'Horror', 'Music', 'Mystery', 'Romance', 'Science', 'Tv', 'Thriller', 'War', 'Western']) AS genre),
matches AS (SELECT DISTINCT l.genre, c.mid FROM catalog c JOIN labels l ON contains(lower(c.genres), lower(l.genre)))
SELECT 'rating_counts' AS table_name, count(*) AS rows FROM stats s LEFT JOIN names n USING (mid)
UNION ALL SELECT 'average_scores', count(*) FROM stats s LEFT JOIN names n USING (mid)
UNION ALL SELECT 'genre_top', count(DISTINCT m.genre) FROM matches m JOIN stats s USING (mid)
