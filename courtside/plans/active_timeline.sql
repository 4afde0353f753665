WITH {scored}
, names AS (
    SELECT name FROM player_board WHERE last_date > DATE '2026-01-01'
    ORDER BY round(total_points, 6) DESC NULLS LAST, name ASC NULLS LAST, dob ASC NULLS LAST, country ASC NULLS LAST LIMIT 25)
SELECT name, date, tourney_name, tourney_id, match_num, round, result, points, bonus, sum(points + bonus) OVER (PARTITION BY name ORDER BY date, round_ord NULLS FIRST, CASE WHEN result = 'winner' THEN 0 ELSE 1 END, tourney_id, match_num
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM scored WHERE name IN (SELECT name FROM names)
