WITH {scored}
, runs AS (
    SELECT name, dob, country, tourney_id, sum(points + bonus) AS total, min(tourney_name) AS tourney_name,
           min(opp_name) FILTER (WHERE round = 'R128') AS opp_r128, min(opp_name) FILTER (WHERE round = 'R64') AS opp_r64,
           min(opp_name) FILTER (WHERE round = 'R32') AS opp_r32, min(opp_name) FILTER (WHERE round = 'R16') AS opp_r16,
           min(opp_name) FILTER (WHERE round = 'QF') AS opp_qf, min(opp_name) FILTER (WHERE round = 'SF') AS opp_sf,
           min(opp_name) FILTER (WHERE round = 'F') AS opp_f
    FROM scored GROUP BY name, dob, country, tourney_id)
SELECT row_number() OVER (ORDER BY round(total, 6) DESC, name ASC NULLS LAST, dob ASC NULLS LAST,
                                   country ASC NULLS LAST, tourney_id ASC NULLS LAST) AS position,
       name, country, tourney_id, tourney_name, CAST(substr(tourney_id, 1, 4) AS INTEGER) AS season, total,
       opp_r128, opp_r64, opp_r32, opp_r16, opp_qf, opp_sf, opp_f
FROM runs ORDER BY position LIMIT 25
