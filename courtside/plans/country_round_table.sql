WITH {scored}
SELECT row_number() OVER (ORDER BY titles DESC, finals DESC, semis DESC, quarters DESC,
       country ASC NULLS LAST) AS position, country, titles, finals, semis, quarters
FROM country_board ORDER BY position LIMIT 25
