WITH {scored}
, numbered AS (
    SELECT *, row_number() OVER (ORDER BY round(total_points, 6) DESC NULLS LAST, name ASC NULLS LAST, dob ASC NULLS LAST, country ASC NULLS LAST) AS overall_position FROM player_board)
SELECT birth_year, overall_position, name, country, total_points
FROM numbered WHERE dob IS NOT NULL AND birth_year > 1933
QUALIFY row_number() OVER (PARTITION BY birth_year ORDER BY overall_position) = 1
