WITH {scored}
SELECT row_number() OVER (ORDER BY titles DESC, finals DESC, semis DESC, quarters DESC, r16 DESC,
       r32 DESC, r64 DESC, r128 DESC, name ASC NULLS LAST, dob ASC NULLS LAST, country ASC NULLS LAST) AS position,
       name, birth_year, country, titles, finals, semis, quarters, r16, r32, r64, r128
FROM player_board ORDER BY position LIMIT 25
