WITH {scored}
, st AS (
    SELECT name, dob, country, CAST(substr(tourney_id, 1, 4) AS INTEGER) AS season, sum(points + bonus) AS total,
           CASE WHEN bool_or(round = 'F' AND result = 'winner') FILTER (WHERE tourney_name = 'Australian Open') THEN 'Champion' ELSE CASE max(round_ord) FILTER (WHERE tourney_name = 'Australian Open') WHEN 7 THEN 'Finalist' WHEN 6 THEN 'Semifinal'
                WHEN 5 THEN 'Quarters' WHEN 4 THEN 'R16' WHEN 3 THEN 'R32' WHEN 2 THEN 'R64' WHEN 1 THEN 'R128' END END AS australian, CASE WHEN bool_or(round = 'F' AND result = 'winner') FILTER (WHERE tourney_name = 'Roland Garros') THEN 'Champion' ELSE CASE max(round_ord) FILTER (WHERE tourney_name = 'Roland Garros') WHEN 7 THEN 'Finalist' WHEN 6 THEN 'Semifinal'
                WHEN 5 THEN 'Quarters' WHEN 4 THEN 'R16' WHEN 3 THEN 'R32' WHEN 2 THEN 'R64' WHEN 1 THEN 'R128' END END AS french, CASE WHEN bool_or(round = 'F' AND result = 'winner') FILTER (WHERE tourney_name = 'Wimbledon') THEN 'Champion' ELSE CASE max(round_ord) FILTER (WHERE tourney_name = 'Wimbledon') WHEN 7 THEN 'Finalist' WHEN 6 THEN 'Semifinal'
                WHEN 5 THEN 'Quarters' WHEN 4 THEN 'R16' WHEN 3 THEN 'R32' WHEN 2 THEN 'R64' WHEN 1 THEN 'R128' END END AS wimbledon, CASE WHEN bool_or(round = 'F' AND result = 'winner') FILTER (WHERE tourney_name = 'US Open') THEN 'Champion' ELSE CASE max(round_ord) FILTER (WHERE tourney_name = 'US Open') WHEN 7 THEN 'Finalist' WHEN 6 THEN 'Semifinal'
                WHEN 5 THEN 'Quarters' WHEN 4 THEN 'R16' WHEN 3 THEN 'R32' WHEN 2 THEN 'R64' WHEN 1 THEN 'R128' END END AS us
    FROM scored GROUP BY name, dob, country, season)
SELECT row_number() OVER (ORDER BY round(total, 6) DESC, name ASC NULLS LAST, dob ASC NULLS LAST,
                                   country ASC NULLS LAST, season ASC NULLS LAST) AS position,
       name, country, season, total, australian, french, wimbledon, us
FROM st ORDER BY position LIMIT 25
