WITH tagtexts AS (SELECT DISTINCT CAST(mid AS INT) AS mid, regexp_replace(replace(tag, ',', ' '), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tag FROM tag_log), taglists AS (SELECT mid, string_agg(tag, '|' ORDER BY tag) AS tags FROM tagtexts GROUP BY mid)
SELECT mid, tags FROM taglists
