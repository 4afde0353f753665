WITH {scored}
SELECT * FROM primary_matches
