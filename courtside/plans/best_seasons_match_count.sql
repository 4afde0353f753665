WITH {scored}
, st AS (
    SELECT name, dob, country, CAST(substr(tourney_id, 1, 4) AS INTEGER) AS season, sum(points + bonus) AS total,
           CASE (count(*) FILTER (WHERE tourney_name = 'Australian Open') + CASE WHEN coalesce(bool_or(round = 'F' AND result = 'winner') FILTER (WHERE tourney_name = 'Australian Open'), false) THEN 1 ELSE 0 END) WHEN 8 THEN 'Champion' WHEN 7 THEN 'Finalist' WHEN 6 THEN 'Semifinal'
                WHEN 5 THEN 'Quarters' WHEN 4 THEN 'R16' WHEN 3 THEN 'R32' WHEN 2 THEN 'R64' ELSE '' END AS australian, CASE (count(*) FILTER (WHERE tourney_name = 'Roland Garros') + CASE WHEN coalesce(bool_or(round = 'F' AND result = 'winner') FILTER (WHERE tourney_name = 'Roland Garros'), false) THEN 1 ELSE 0 END) WHEN 8 THEN 'Champion' WHEN 7 THEN 'Finalist' WHEN 6 THEN 'Semifinal'
                WHEN 5 THEN 'Quarters' WHEN 4 THEN 'R16' WHEN 3 THEN 'R32' WHEN 2 THEN 'R64' ELSE '' END AS french, CASE (count(*) FILTER (WHERE tourney_name = 'Wimbledon') + CASE WHEN coalesce(bool_or(round = 'F' AND result = 'winner') FILTER (WHERE tourney_name = 'Wimbledon'), false) THEN 1 ELSE 0 END) WHEN 8 THEN 'Champion' WHEN 7 THEN 'Finalist' WHEN 6 THEN 'Semifinal'
                WHEN 5 THEN 'Quarters' WHEN 4 THEN 'R16' WHEN 3 THEN 'R32' WHEN 2 THEN 'R64' ELSE '' END AS wimbledon, CASE (count(*) FILTER (WHERE tourney_name = 'US Open') + CASE WHEN coalesce(bool_or(round = 'F' AND result = 'winner') FILTER (WHERE tourney_name = 'US Open'), false) THEN 1 ELSE 0 END) WHEN 8 THEN 'Champion' WHEN 7 THEN 'Finalist' WHEN 6 THEN 'Semifinal'
                WHEN 5 THEN 'Quarters' WHEN 4 THEN 'R16' WHEN 3 THEN 'R32' WHEN 2 THEN 'R64' ELSE '' END AS us
    FROM scored GROUP BY name, dob, country, season)
SELECT row_number() OVER (ORDER BY round(total, 6) DESC, name ASC NULLS LAST, dob ASC NULLS LAST,
                                   country ASC NULLS LAST, season ASC NULLS LAST) AS position,
       name, country, season, total, australian, french, wimbledon, us
FROM st ORDER BY position LIMIT 25
