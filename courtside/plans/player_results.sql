WITH {scored}
SELECT * FROM results
