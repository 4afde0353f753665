WITH {scored}
SELECT row_number() OVER (ORDER BY round(total_points, 6) DESC NULLS LAST, country ASC NULLS LAST) AS position, country, total_points, victory_points,
       bonus_points, victories, australian, french, wimbledon, us
FROM country_board ORDER BY position LIMIT 25
