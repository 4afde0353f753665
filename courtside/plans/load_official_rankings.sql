WITH {scored}
SELECT ranking_date, rank, player_id, points, name FROM official
