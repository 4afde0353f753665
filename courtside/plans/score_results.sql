WITH {scored}
SELECT * FROM scored_base
