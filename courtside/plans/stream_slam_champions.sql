WITH {scored}
SELECT tourney_id, date, winner_id AS champion_id, winner_name AS champion,
       loser_id AS runner_up_id, loser_name AS runner_up
FROM primary_matches WHERE round = 'F'
QUALIFY row_number() OVER (PARTITION BY tourney_id) = 1
