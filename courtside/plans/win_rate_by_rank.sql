WITH {scored}
SELECT rank, wins, losses, win_rate FROM rates
