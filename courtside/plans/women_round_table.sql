-- Top 25 women by titles, then finals, semifinals and each earlier round.
WITH {women},
board AS (
    SELECT name, dob, ioc,
           count(*) FILTER (WHERE round = 'F' AND result = 'winner') AS titles,
           count(*) FILTER (WHERE round = 'F') AS finals,
           count(*) FILTER (WHERE round = 'SF') AS semis,
           count(*) FILTER (WHERE round = 'QF') AS quarters,
           count(*) FILTER (WHERE round = 'R16') AS r16,
           count(*) FILTER (WHERE round = 'R32') AS r32,
           count(*) FILTER (WHERE round = 'R64') AS r64,
           count(*) FILTER (WHERE round = 'R128') AS r128
    FROM w_scored GROUP BY name, dob, ioc
)
SELECT row_number() OVER (ORDER BY titles DESC, finals DESC, semis DESC, quarters DESC, r16 DESC,
       r32 DESC, r64 DESC, r128 DESC, name ASC NULLS LAST, dob ASC NULLS LAST, ioc ASC NULLS LAST) AS position,
       name, year(dob) AS birth_year, ioc, titles, finals, semis, quarters, r16, r32, r64, r128
FROM board ORDER BY position LIMIT 25
