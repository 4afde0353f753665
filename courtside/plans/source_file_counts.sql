WITH rows AS (
    SELECT *, CASE WHEN tourney_date BETWEEN 10000101 AND 99991231
                   THEN CAST(try_strptime(lpad(CAST(tourney_date AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) END AS d
    FROM match_feed)
SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE tourney_level = 'G' AND d > DATE '1968-03-01') AS kept,
       count(*) - count(DISTINCT (tourney_id, match_num)) AS repeats,
       count(*) FILTER (WHERE ingested_at > CAST(d + INTERVAL 365 DAY AS TIMESTAMP)) AS late
FROM rows GROUP BY source_file
