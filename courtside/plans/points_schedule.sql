WITH {scored}
SELECT rank, 'win' AS kind, win_points AS value FROM curve
UNION ALL
SELECT rank, 'loss', -lose_points FROM curve
