WITH {scored}
SELECT tourney_id, tourney_name, date, match_num, winner_id, loser_id, winner_name,
       loser_name, winner_rank, loser_rank, round, score
FROM resolved
