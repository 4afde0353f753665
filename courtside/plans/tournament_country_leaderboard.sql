WITH {scored}
, tcb AS (
    SELECT *, row_number() OVER (PARTITION BY tourney_name ORDER BY round(total_points, 6) DESC NULLS LAST, country ASC NULLS LAST) AS position
    FROM (SELECT *, victory_points + bonus_points AS total_points
          FROM (SELECT tourney_name, country, sum(greatest(points, 0)) AS victory_points,
                       CAST(sum(bonus) AS BIGINT) AS bonus_points,
                       count(*) FILTER (WHERE points > 0) AS victories,
                       count(*) FILTER (WHERE round = 'F' AND result = 'winner') AS titles,
                       count(*) FILTER (WHERE round = 'F') AS finals
                FROM scored GROUP BY tourney_name, country)))
SELECT tourney_name, position, country, total_points, victory_points, bonus_points, victories, titles, finals
FROM tcb WHERE position <= 25
