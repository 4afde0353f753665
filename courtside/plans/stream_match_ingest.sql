WITH {scored}
SELECT tourney_id, match_num, tourney_name, date, winner_id, loser_id, winner_name, loser_name,
       winner_rank, loser_rank, round, score
FROM primary_matches
QUALIFY row_number() OVER (PARTITION BY tourney_id, match_num) = 1
