WITH {scored},
sides AS (
  SELECT try_cast(left(tourney_id, 4) AS INTEGER) AS season, rank, CAST(result = 'winner' AS INTEGER) AS won
  FROM results WHERE rank BETWEEN 1 AND 100 AND season IS NOT NULL
),
past AS (
  SELECT s.season, p.rank, count(*) AS n, sum(p.won) AS wins, avg(p.won) AS y, sqrt(p.rank) AS root
  FROM (SELECT DISTINCT season FROM sides) s JOIN sides p ON p.season < s.season GROUP BY s.season, p.rank
),
sums AS (
  SELECT season, sum(n) AS train_rows, sum(wins) / sum(n) AS flat, avg(rank) AS mr, avg(root) AS ms, avg(y) AS my,
    var_pop(rank) AS srr, var_pop(root) AS sss, covar_pop(rank, root) AS srs, covar_pop(rank, y) AS sry, covar_pop(root, y) AS ssy
  FROM past GROUP BY season HAVING count(*) >= 3
),
slopes AS (
  SELECT *, (sss * sry - srs * ssy) / (srr * sss - srs * srs) AS b1, (srr * ssy - srs * sry) / (srr * sss - srs * srs) AS b2
  FROM sums
),
tested AS (
  SELECT s.season, s.won, c.*EXCLUDE (season), my - b1 * mr - b2 * ms AS b0, my - b1 * mr - b2 * ms + b1 * s.rank + b2 * sqrt(s.rank) AS p
  FROM sides s JOIN slopes c ON c.season = s.season
)
SELECT season, CAST(any_value(train_rows) AS BIGINT) AS train_rows, count(*) AS test_rows, any_value(b0) AS b0, any_value(b1) AS b1,
  any_value(b2) AS b2, avg((won - p) ** 2) AS curve_error, avg((won - flat) ** 2) AS flat_error, avg(p - won) AS bias
FROM tested GROUP BY season
