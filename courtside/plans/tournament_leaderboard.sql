WITH {scored}
, tb AS (
    SELECT *, victory_points + bonus_points AS total_points,
           CASE WHEN victories + defeats > 0 THEN victories / (victories + defeats) END AS win_pct
    FROM (SELECT tourney_name, name, dob, country, sum(points) AS victory_points, CAST(sum(bonus) AS BIGINT) AS bonus_points,
           count(*) FILTER (WHERE points > 0) AS victories, count(*) FILTER (WHERE points < 0) AS defeats,
                 count(*) FILTER (WHERE round = 'F' AND result = 'winner') AS titles,
                 count(*) FILTER (WHERE round = 'F') AS finals
          FROM scored GROUP BY tourney_name, name, dob, country)),
tboard AS (
    SELECT *, row_number() OVER (PARTITION BY tourney_name ORDER BY round(total_points, 6) DESC NULLS LAST, name ASC NULLS LAST, dob ASC NULLS LAST, country ASC NULLS LAST) AS position FROM tb)
SELECT tourney_name, position, name, year(dob) AS birth_year, country, total_points, victory_points,
       bonus_points, victories, defeats, win_pct, titles, finals
FROM tboard WHERE position <= 25
