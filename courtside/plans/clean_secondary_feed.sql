WITH {scored}
SELECT * FROM secondary_matches
