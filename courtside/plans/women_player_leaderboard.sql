WITH {women},
board AS (
    SELECT *, victory_points + bonus_points AS total_points,
           CASE WHEN victories + defeats > 0 THEN victories / (victories + defeats) END AS win_pct
    FROM (SELECT name, dob, ioc, sum(points) AS victory_points, CAST(sum(bonus) AS BIGINT) AS bonus_points,
                 count(*) FILTER (WHERE points > 0) AS victories,
                 count(*) FILTER (WHERE points < 0) AS defeats
          FROM w_scored GROUP BY name, dob, ioc)
)
SELECT row_number() OVER (ORDER BY round(total_points, 6) DESC NULLS LAST, name ASC NULLS LAST,
                                   dob ASC NULLS LAST, ioc ASC NULLS LAST) AS position,
       name, year(dob) AS birth_year, ioc, total_points, victory_points, bonus_points, victories,
       defeats, win_pct
FROM board ORDER BY position LIMIT 25
