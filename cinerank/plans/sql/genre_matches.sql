WITH ratings AS (SELECT CAST(uid AS INT) AS uid, CAST(mid AS INT) AS mid, score FROM rating_log WHERE score IS NOT NULL),
catalog AS (SELECT DISTINCT CAST(mid AS INT) AS mid, regexp_replace(name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name, regexp_replace(genres, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS genres FROM movie_catalog),
stats AS (SELECT mid, count(*) AS count, sum(score) AS score_sum, sum(score) / count(*) AS avg FROM ratings GROUP BY mid),
labels AS (SELECT unnest(['Action', 'Adventure', 'Animation', 'Comedy', 'Crime', 'Documentary', 'Drama', 'Family', 'Fantasy', 'Foreign', 'History', 'Horror', 'Music', 'Mystery', 'Romance', 'Science', 'Tv', 'Thriller', 'War', 'Western']) AS genre),
matches AS (SELECT DISTINCT l.genre, c.mid, c.name FROM catalog c JOIN labels l ON contains(lower(c.genres), lower(l.genre))), scored AS (SELECT m.genre, m.mid, m.name, s.avg AS score FROM matches m JOIN stats s USING (mid))
SELECT genre, mid, name, score AS avg FROM scored
