-- Cursor count and span of the seven days before 2024-07-01, then the five newest cursors.
SELECT 'window' AS kind, 0 AS rank, CAST(count(*) AS BIGINT) AS n, min(__cursor__) AS ts_min, max(__cursor__) AS ts_max,
       CAST(NULL AS TIMESTAMP) AS ts
FROM betslips
WHERE __cursor__ BETWEEN TIMESTAMP '2024-06-24 00:00:00' AND TIMESTAMP '2024-07-01 00:00:00'
UNION ALL
SELECT 'newest', CAST(row_number() OVER (ORDER BY ts DESC) AS INTEGER), NULL, NULL, NULL, ts
FROM (SELECT __cursor__ AS ts FROM betslips WHERE __cursor__ IS NOT NULL ORDER BY ts DESC LIMIT 5)
