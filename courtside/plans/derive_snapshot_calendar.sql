WITH {scored}
SELECT tourney_id, date, snapshot_date, source FROM calendar
