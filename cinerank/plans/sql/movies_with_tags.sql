WITH catalog AS (SELECT DISTINCT CAST(mid AS INT) AS mid, regexp_replace(name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name, regexp_replace(genres, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS genres FROM movie_catalog),
tagtexts AS (SELECT DISTINCT CAST(mid AS INT) AS mid, regexp_replace(replace(tag, ',', ' '), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tag FROM tag_log), taglists AS (SELECT mid, string_agg(tag, '|' ORDER BY tag) AS tags FROM tagtexts GROUP BY mid)
SELECT c.mid, c.name, c.genres, t.tags FROM catalog c LEFT JOIN taglists t USING (mid)
