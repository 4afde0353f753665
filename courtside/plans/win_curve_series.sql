WITH {scored}
SELECT r.rank, r.win_rate AS observed, f.b0 + f.b1 * r.rank + f.b2 * sqrt(r.rank) AS fitted
FROM rates r CROSS JOIN fit f
