WITH {scored}
SELECT player_id, first(name ORDER BY round_ord ASC NULLS LAST, match_num, result DESC) AS name, tourney_id,
       first(tourney_name ORDER BY round_ord ASC NULLS LAST, match_num, result DESC) AS tourney_name,
       first(date ORDER BY round_ord ASC NULLS LAST, match_num, result DESC) AS date,
       first(rank ORDER BY round_ord ASC NULLS LAST, match_num, result DESC) FILTER (WHERE rank IS NOT NULL) AS rank
FROM results WHERE player_id IS NOT NULL GROUP BY player_id, tourney_id
