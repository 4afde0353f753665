WITH {women}
SELECT * FROM w_scored
