WITH {scored}
, profile AS (
    SELECT name, dob, country, height, hand, sum(points) + sum(bonus) AS total_points
    FROM scored GROUP BY name, dob, country, height, hand),
names AS (
    SELECT name FROM profile
    ORDER BY round(total_points, 6) DESC, name ASC NULLS LAST, dob ASC NULLS LAST, country ASC NULLS LAST,
             height ASC NULLS LAST, hand ASC NULLS LAST
    LIMIT 25)
SELECT name, date, tourney_name, tourney_id, match_num, round, result, points, bonus,
       sum(points + bonus) OVER (PARTITION BY name ORDER BY date, round_ord NULLS FIRST, CASE WHEN result = 'winner' THEN 0 ELSE 1 END, tourney_id, match_num
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total,
       sum(points + bonus) OVER (PARTITION BY name, tourney_name ORDER BY date, round_ord NULLS FIRST, CASE WHEN result = 'winner' THEN 0 ELSE 1 END, tourney_id, match_num
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_in_tournament
FROM scored WHERE name IN (SELECT name FROM names)
