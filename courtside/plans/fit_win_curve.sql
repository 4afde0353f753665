WITH {scored}
SELECT b0, b1, b2, n_ranks FROM fit
