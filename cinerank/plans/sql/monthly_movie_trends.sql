WITH parsed AS (SELECT *, regexp_extract(regexp_replace(rated_at, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^([0-9]{4})([/-])([0-9]{1,2})([/-])([0-9]{1,2})( |$)', ['y', 's1', 'm', 's2', 'd']) AS p FROM rating_log),
dated AS (SELECT mid, score, CASE WHEN p.y <> '' AND p.s1 = p.s2 THEN TRY_CAST(p.y || '-' || lpad(p.m, 2, '0') || '-' || lpad(p.d, 2, '0') AS DATE) END AS day FROM parsed),
monthly AS (SELECT date_trunc('month', day) AS month, CAST(mid AS INT) AS mid, count(*) AS count, avg(score) AS avg FROM dated
            WHERE score IS NOT NULL AND day IS NOT NULL GROUP BY ALL)
SELECT strftime(m.month, '%Y-%m') AS month, m.mid, m.count, m.avg, coalesce(b.count, 0) AS previous,
       CAST(row_number() OVER (PARTITION BY m.month ORDER BY m.count DESC, m.mid) AS INT) AS rank
FROM monthly m LEFT JOIN monthly b ON b.mid = m.mid AND b.month = m.month - INTERVAL 1 MONTH
