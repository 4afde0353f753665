WITH {scored}
SELECT row_number() OVER (ORDER BY round(total_points, 6) DESC NULLS LAST, name ASC NULLS LAST, dob ASC NULLS LAST, country ASC NULLS LAST) AS position, name, birth_year, country, total_points, victory_points, bonus_points, victories, defeats, win_pct, titles, finals, last_date
FROM player_board WHERE last_date > DATE '2026-01-01' ORDER BY position LIMIT 25
