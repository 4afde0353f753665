WITH {scored}
SELECT tourney_id, name, rank, country_name FROM elo
