-- Champion and runner-up of every men's slam event (smallest match number if several finals).
WITH {scored},
finals AS (
    SELECT *, row_number() OVER (PARTITION BY tourney_id ORDER BY match_num) AS k
    FROM canonical WHERE round = 'F'
)
SELECT tourney_id, tourney_name, date, winner_id AS champion_id, winner_name AS champion,
       loser_id AS runner_up_id, loser_name AS runner_up
FROM finals WHERE k = 1
