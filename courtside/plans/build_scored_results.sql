WITH {scored}
SELECT * FROM scored
