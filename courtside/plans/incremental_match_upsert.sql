SELECT tourney_id, match_num, tourney_name, tourney_date, winner_id, loser_id, winner_name,
       loser_name, winner_rank, loser_rank, round, score, ingested_at
FROM match_feed
QUALIFY row_number() OVER (PARTITION BY tourney_id, match_num ORDER BY ingested_at DESC) = 1
