WITH {scored}
SELECT row_number() OVER (ORDER BY round(total_points, 6) DESC NULLS LAST, country ASC NULLS LAST) AS position, country,
       round_even(total_points, 2) AS total_points, round_even(victory_points, 2) AS victory_points,
       bonus_points, victories, finals, semis
FROM country_board WHERE titles = 0 ORDER BY position LIMIT 10
