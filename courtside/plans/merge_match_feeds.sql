WITH {scored}
SELECT * FROM merged
