WITH {scored}
SELECT tourney_id, name, rank FROM snapshots
