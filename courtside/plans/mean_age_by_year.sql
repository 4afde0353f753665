WITH {scored}
, year_end AS (
    SELECT o.ranking_date AS rank_date, o.rank, o.player_id, p.name_first || ' ' || p.name_last AS name,
           CASE WHEN p.dob BETWEEN 10000101 AND 99991231
                THEN CAST(try_strptime(lpad(CAST(p.dob AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) END AS dob,
           p.hand, p.ioc, p.height
    FROM official o LEFT JOIN player_registry p ON p.player_id = o.player_id
    WHERE o.rank <= 100
      AND o.ranking_date IN (SELECT max(ranking_date) FROM official WHERE ranking_date IS NOT NULL
                             GROUP BY year(ranking_date))),
top100 AS (SELECT *, date_diff('day', dob, rank_date) / 365.25 AS age FROM year_end)
SELECT year(rank_date) AS year, count(*) AS n,
       CASE WHEN count(age) = count(*) THEN avg(age) END AS mean_age, avg(age) AS mean_age_known
FROM top100 WHERE rank <= 50 GROUP BY year(rank_date)
