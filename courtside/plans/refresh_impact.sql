WITH {scored},
latest AS (
    SELECT max(date) AS date FROM scored
),
rates_then AS (
    SELECT rank, count(*) FILTER (WHERE result = 'winner') / count(*) AS win_rate
    FROM scored WHERE rank BETWEEN 1 AND 100 AND date < (SELECT date FROM latest) GROUP BY rank
),
moments_then AS (
    SELECT avg(rank) AS mr, avg(sqrt(rank)) AS ms, avg(win_rate) AS my,
           var_pop(rank) AS srr, var_pop(sqrt(rank)) AS sss, covar_pop(rank, sqrt(rank)) AS srs,
           covar_pop(rank, win_rate) AS sry, covar_pop(sqrt(rank), win_rate) AS ssy
    FROM rates_then
),
slopes_then AS (
    SELECT mr, ms, my, (sss * sry - srs * ssy) / (srr * sss - srs * srs) AS b1,
           (srr * ssy - srs * sry) / (srr * sss - srs * srs) AS b2
    FROM moments_then
),
fitted_then AS (
    SELECT r.range AS rank, my - b1 * mr - b2 * ms + b1 * r.range + b2 * sqrt(r.range) AS fitted
    FROM range(1, 101) r CROSS JOIN slopes_then
),
rows_then AS (
    SELECT s.*, s.date < l.date AS earlier,
           CASE WHEN s.score = 'W/O' OR s.opp_rank IS NULL OR s.opp_rank >= 100 OR s.result = 'loser' THEN s.points
                ELSE 1 + 99 * (f.fitted - x.lo) / (x.hi - x.lo) END AS points_then
    FROM scored s CROSS JOIN latest l CROSS JOIN (SELECT min(fitted) AS lo, max(fitted) AS hi FROM fitted_then) x
    LEFT JOIN fitted_then f ON f.rank = s.opp_rank
),
totals AS (
    SELECT name, dob, country, bool_or(earlier) AS known,
           coalesce(sum(points_then + bonus) FILTER (WHERE earlier), 0) AS total_before,
           coalesce(sum(points + bonus) FILTER (WHERE earlier), 0) AS rescored_before,
           sum(points + bonus) AS total_after
    FROM rows_then GROUP BY name, dob, country
)
SELECT name, dob, country,
       CASE WHEN known THEN row_number() OVER (PARTITION BY known ORDER BY round(total_before, 6) DESC,
            name NULLS LAST, dob NULLS LAST, country NULLS LAST) END AS position_before,
       row_number() OVER (ORDER BY round(total_after, 6) DESC, name NULLS LAST, dob NULLS LAST, country NULLS LAST) AS position_after,
       total_before, rescored_before, total_after
FROM totals
