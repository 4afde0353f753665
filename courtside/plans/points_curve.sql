WITH {scored}
SELECT rank, wins, losses, win_rate, fitted, win_points, lose_points FROM curve
