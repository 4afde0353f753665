WITH {women}
SELECT * FROM w_canonical
