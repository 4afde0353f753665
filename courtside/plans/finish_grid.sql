WITH {scored}
, champs AS (
    SELECT name FROM scored GROUP BY name
    HAVING count(*) FILTER (WHERE round = 'F' AND result = 'winner') >= 3),
ev AS (
    SELECT name, tourney_id, min(date) AS date,
           CASE min(tourney_name) WHEN 'Australian Open' THEN 'Australian'
                                  WHEN 'Roland Garros' THEN 'French' ELSE min(tourney_name) END AS tournament,
           CAST(substr(tourney_id, 1, 4) AS INTEGER) AS season,
           CASE WHEN bool_or(round = 'F' AND result = 'winner') THEN 'W'
                ELSE CASE max(round_ord) WHEN 7 THEN 'F' WHEN 6 THEN 'SF' WHEN 5 THEN 'QF' WHEN 4 THEN '4th'
                                         WHEN 3 THEN '3rd' WHEN 2 THEN '2nd' WHEN 1 THEN '1st' END END AS finish
    FROM scored WHERE name IN (SELECT name FROM champs)
    GROUP BY name, tourney_id)
SELECT name, tournament, season,
       coalesce(string_agg(finish, '/' ORDER BY date, tourney_id), '') AS cell,
       min(min(season)) OVER (PARTITION BY name) AS debut
FROM ev GROUP BY name, tournament, season
