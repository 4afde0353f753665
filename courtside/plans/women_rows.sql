-- Shared WITH clauses: the women's scored build stated in DuckDB SQL.
w_matches AS (
    SELECT tourney_id AS orig_id,
           CASE WHEN contains(tourney_id, 'FRA') THEN substr(tourney_id, 1, 4) || '-520' || ed
                WHEN contains(tourney_id, 'GBR') THEN substr(tourney_id, 1, 4) || '-540' || ed
                WHEN contains(tourney_id, 'AUS') THEN substr(tourney_id, 1, 4) || '-'
                     || CASE WHEN (tourney_date // 100) % 100 = 12 THEN '581' ELSE '580' END || ed
                WHEN contains(tourney_id, 'USA') THEN substr(tourney_id, 1, 4) || '-560' || ed
                ELSE tourney_id END AS tourney_id,
           tourney_name, date, match_num, winner_id, loser_id, winner_name, loser_name,
           winner_seed, loser_seed, winner_rank, loser_rank, round, score
    FROM (SELECT *, regexp_extract(tourney_id, '^\d{4}-.*-\d{4}(-\d+)$', 1) AS ed,
                 CASE WHEN tourney_date BETWEEN 10000101 AND 99991231
                      THEN CAST(try_strptime(lpad(CAST(tourney_date AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE)
                 END AS date
          FROM women_feed WHERE tourney_level = 'G')
    WHERE date > DATE '1968-03-01'
),
w_official AS (
    SELECT CASE WHEN r.ranking_date BETWEEN 10000101 AND 99991231
                THEN CAST(try_strptime(lpad(CAST(r.ranking_date AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE)
           END AS ranking_date,
           r.rank, p.name_first || ' ' || p.name_last AS name
    FROM women_rankings r LEFT JOIN women_registry p ON p.player_id = r.player
),
w_events AS (SELECT tourney_id, min(date) AS date FROM w_matches GROUP BY tourney_id),
w_calendar AS (
    SELECT e.tourney_id,
           (SELECT max(o.ranking_date) FROM w_official o WHERE o.ranking_date <= e.date) AS snapshot_date
    FROM w_events e
),
w_snapshots AS (
    SELECT c.tourney_id, o.name, min(o.rank) AS rank
    FROM w_official o JOIN w_calendar c ON o.ranking_date = c.snapshot_date
    WHERE o.name IS NOT NULL GROUP BY c.tourney_id, o.name
),
w_resolved AS (
    SELECT m.orig_id, m.tourney_id, m.tourney_name, m.date, m.match_num, m.winner_id, m.loser_id,
           m.winner_name, m.loser_name,
           CAST(coalesce(m.winner_seed, m.winner_rank, sw.rank) AS INTEGER) AS winner_rank,
           CAST(coalesce(m.loser_seed, m.loser_rank, sl.rank) AS INTEGER) AS loser_rank,
           m.round, m.score
    FROM w_matches m
    LEFT JOIN w_snapshots sw ON sw.tourney_id = m.tourney_id AND sw.name = m.winner_name
    LEFT JOIN w_snapshots sl ON sl.tourney_id = m.tourney_id AND sl.name = m.loser_name
),
w_one AS (
    SELECT * EXCLUDE (orig_id)
             REPLACE (CASE tourney_name WHEN 'Us Open' THEN 'US Open'
                                        WHEN 'Australian Open-2' THEN 'Australian Open'
                                        ELSE tourney_name END AS tourney_name),
           CASE round WHEN 'R128' THEN 1 WHEN 'R64' THEN 2 WHEN 'R32' THEN 3 WHEN 'R16' THEN 4
                      WHEN 'QF' THEN 5 WHEN 'SF' THEN 6 WHEN 'F' THEN 7 END AS round_ord
    FROM w_resolved
    QUALIFY row_number() OVER (PARTITION BY orig_id, match_num ORDER BY winner_rank) = 1
),
w_canonical AS (
    SELECT tourney_id, tourney_name, date, match_num,
           row_number() OVER (ORDER BY date, round_ord NULLS FIRST, tourney_id, match_num) AS match_seq,
           winner_id, loser_id, winner_name, loser_name, winner_rank, loser_rank, round, round_ord, score
    FROM w_one
),
w_results AS (
    SELECT tourney_id, tourney_name, date, match_num, winner_id AS player_id, loser_id AS opp_id,
           winner_name AS name, loser_name AS opp_name, winner_rank AS rank, loser_rank AS opp_rank,
           round, round_ord, score, 'winner' AS result
    FROM w_canonical
    UNION ALL
    SELECT tourney_id, tourney_name, date, match_num, loser_id, winner_id, loser_name, winner_name,
           loser_rank, winner_rank, round, round_ord, score, 'loser'
    FROM w_canonical
),
w_rates AS (
    SELECT rank, count(*) FILTER (WHERE result = 'winner') / count(*) AS win_rate
    FROM w_results WHERE rank BETWEEN 1 AND 100 GROUP BY rank
),
w_fit AS (
    SELECT my - b1 * mr - b2 * ms AS b0, b1, b2
    FROM (SELECT mr, ms, my, (sss * sry - srs * ssy) / (srr * sss - srs * srs) AS b1,
                 (srr * ssy - srs * sry) / (srr * sss - srs * srs) AS b2
          FROM (SELECT avg(rank) AS mr, avg(sqrt(rank)) AS ms, avg(win_rate) AS my,
                       var_pop(rank) AS srr, var_pop(sqrt(rank)) AS sss,
                       covar_pop(rank, sqrt(rank)) AS srs, covar_pop(rank, win_rate) AS sry,
                       covar_pop(sqrt(rank), win_rate) AS ssy
                FROM w_rates))
),
w_fitted AS (
    SELECT CAST(r.range AS INTEGER) AS rank, f.b0 + f.b1 * r.range + f.b2 * sqrt(r.range) AS fitted
    FROM range(1, 101) r CROSS JOIN w_fit f
),
w_curve AS (
    SELECT f.rank, 1 + 99 * (f.fitted - x.lo) / (x.hi - x.lo) AS win_points, -f.rank / 2.0 AS lose_points
    FROM w_fitted f CROSS JOIN (SELECT min(fitted) AS lo, max(fitted) AS hi FROM w_fitted) x
),
w_scored AS (
    SELECT r.*,
           CAST(CASE WHEN r.score = 'W/O' THEN 0
                     WHEN r.result = 'winner' AND (r.opp_rank IS NULL OR r.opp_rank >= 100) THEN 1
                     WHEN r.result = 'loser' AND (r.opp_rank IS NULL OR r.opp_rank >= 100) THEN -50
                     WHEN r.result = 'winner' THEN c.win_points
                     ELSE c.lose_points END AS DOUBLE) AS points,
           CAST(CASE WHEN r.result = 'winner' AND r.round = 'R16' THEN 10
                     WHEN r.result = 'winner' AND r.round = 'QF' THEN 20
                     WHEN r.result = 'winner' AND r.round = 'SF' THEN 30
                     WHEN r.result = 'winner' AND r.round = 'F' THEN 40
                     ELSE 0 END AS INTEGER) AS bonus,
           CASE WHEN p.dob BETWEEN 10000101 AND 99991231
                THEN CAST(try_strptime(lpad(CAST(p.dob AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE)
           END AS dob,
           p.hand, p.height, p.ioc
    FROM w_results r
    LEFT JOIN w_curve c ON c.rank = r.opp_rank
    LEFT JOIN women_registry p ON p.player_id = r.player_id AND p.name_first || ' ' || p.name_last = r.name
)
