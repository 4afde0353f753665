-- Shared WITH clauses: the men's scored build stated in DuckDB SQL.
-- Each clause is one stage; report statements select from the later ones.
primary_matches AS (
    SELECT tourney_id, tourney_name, date, match_num, winner_id, loser_id, winner_name, loser_name,
           winner_seed, loser_seed, winner_rank, loser_rank, round, score
    FROM (SELECT *, CASE WHEN tourney_date BETWEEN 10000101 AND 99991231
                         THEN CAST(try_strptime(lpad(CAST(tourney_date AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE)
                    END AS date
          FROM match_feed WHERE tourney_level = 'G')
    WHERE date > DATE '1968-03-01'
),
secondary_matches AS (
    SELECT tourney_id, tourney_name, date, match_num,
           CAST(winner_id AS VARCHAR) AS winner_id, CAST(loser_id AS VARCHAR) AS loser_id,
           array_to_string(list_transform(string_split(replace(replace(winner_name, '-', ' '), '''', ''), ' '),
                   lambda w: upper(w[1]) || lower(w[2:])), ' ') AS winner_name,
           array_to_string(list_transform(string_split(replace(replace(loser_name, '-', ' '), '''', ''), ' '),
                   lambda w: upper(w[1]) || lower(w[2:])), ' ') AS loser_name,
           TRY_CAST(winner_seed AS INTEGER) AS winner_seed, TRY_CAST(loser_seed AS INTEGER) AS loser_seed,
           winner_rank, loser_rank, round, score
    FROM (SELECT *, CASE WHEN tourney_date BETWEEN 10000101 AND 99991231
                         THEN CAST(try_strptime(lpad(CAST(tourney_date AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE)
                    END AS date
          FROM secondary_feed WHERE tourney_level = 'G')
    WHERE date > DATE '1968-03-01'
),
secondary_names AS (
    SELECT id, array_to_string(list_transform(string_split(replace(replace(player, '-', ' '), '''', ''), ' '),
               lambda w: upper(w[1]) || lower(w[2:])), ' ') AS name,
           birthdate, hand, ioc, height
    FROM secondary_registry
),
feed_ids AS (
    SELECT secondary_id, min(name) AS feed_name
    FROM (SELECT CAST(winner_id AS VARCHAR) AS secondary_id, winner_name AS raw FROM secondary_feed
          UNION ALL
          SELECT CAST(loser_id AS VARCHAR), loser_name FROM secondary_feed) s,
         LATERAL (SELECT array_to_string(list_transform(string_split(replace(replace(raw, '-', ' '), '''', ''), ' '),
                  lambda w: upper(w[1]) || lower(w[2:])), ' ') AS name)
    WHERE secondary_id IS NOT NULL
    GROUP BY secondary_id
),
secondary_ids AS (
    SELECT coalesce(f.secondary_id, r.id) AS secondary_id, coalesce(f.feed_name, r.name) AS name
    FROM feed_ids f FULL JOIN (SELECT id, name FROM secondary_names WHERE id IS NOT NULL) r
         ON f.secondary_id = r.id
),
primary_full AS (
    SELECT name_first || ' ' || name_last AS name, min(player_id) AS primary_id
    FROM player_registry WHERE name_first IS NOT NULL AND name_last IS NOT NULL
    GROUP BY 1
),
first_of_name AS (
    SELECT name, min(secondary_id) AS first_id FROM secondary_ids WHERE name IS NOT NULL GROUP BY name
),
crosswalk AS (
    SELECT s.secondary_id, s.name,
           CASE WHEN s.secondary_id = fo.first_id AND pf.primary_id IS NOT NULL THEN pf.primary_id
                ELSE (SELECT max(player_id) FROM player_registry)
                     + row_number() OVER (ORDER BY s.secondary_id) END AS player_id,
           coalesce(s.secondary_id = fo.first_id AND pf.primary_id IS NOT NULL, false) AS matched,
           coalesce(s.secondary_id <> fo.first_id AND pf.primary_id IS NOT NULL, false) AS lost
    FROM secondary_ids s
    LEFT JOIN first_of_name fo ON fo.name = s.name
    LEFT JOIN primary_full pf ON pf.name = s.name
),
merged_registry AS (
    SELECT player_id, name_first || ' ' || name_last AS name, dob, hand, ioc, height,
           'primary' AS source
    FROM player_registry
    UNION ALL
    SELECT cw.player_id, s.name, s.birthdate AS dob, s.hand, s.ioc, s.height, 'secondary'
    FROM secondary_names s LEFT JOIN crosswalk cw ON cw.secondary_id = s.id
    WHERE NOT EXISTS (SELECT 1 FROM player_registry p
                      WHERE p.name_first || ' ' || p.name_last = s.name)
),
merged AS (
    SELECT * FROM primary_matches
    UNION ALL
    SELECT s.tourney_id, s.tourney_name, s.date, s.match_num, cw.player_id, cl.player_id,
           s.winner_name, s.loser_name, s.winner_seed, s.loser_seed, s.winner_rank, s.loser_rank,
           s.round, s.score
    FROM secondary_matches s
    LEFT JOIN crosswalk cw ON cw.secondary_id = s.winner_id
    LEFT JOIN crosswalk cl ON cl.secondary_id = s.loser_id
),
official AS (
    SELECT CASE WHEN r.ranking_date BETWEEN 10000101 AND 99991231
                THEN CAST(try_strptime(lpad(CAST(r.ranking_date AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE)
           END AS ranking_date,
           r.rank, r.player AS player_id, r.points, p.name_first || ' ' || p.name_last AS name
    FROM ranking_feed r LEFT JOIN player_registry p ON p.player_id = r.player
),
name_lists AS (
    SELECT source, rank, name, country_name,
           CASE WHEN d > DATE '2050-01-01' THEN CAST(d - INTERVAL 100 YEAR AS DATE) ELSE d END AS ranking_date
    FROM (SELECT *, CAST(try_strptime(
                   CASE WHEN regexp_full_match(trim(bestRankDate), '\d{1,2}/\d{1,2}/\d{2}')
                        THEN '20' || split_part(trim(bestRankDate), '/', 3)
                        WHEN regexp_full_match(trim(bestRankDate), '\d{1,2}/\d{1,2}/\d{4}')
                        THEN split_part(trim(bestRankDate), '/', 3) END
                   || '-' || lpad(split_part(trim(bestRankDate), '/', 1), 2, '0')
                   || '-' || lpad(split_part(trim(bestRankDate), '/', 2), 2, '0'), '%Y-%m-%d') AS DATE) AS d
          FROM name_rankings)
    WHERE d IS NOT NULL
),
events AS (
    SELECT tourney_id, min(date) AS date FROM merged GROUP BY tourney_id
),
calendar AS (
    SELECT e.tourney_id, e.date,
           (SELECT max(o.ranking_date) FROM official o WHERE o.ranking_date <= e.date) AS snapshot_date,
           'official' AS source
    FROM events e
),
snapshot_rows AS (
    SELECT c.tourney_id, o.name, o.rank
    FROM official o JOIN calendar c ON o.ranking_date = c.snapshot_date
    WHERE o.name IS NOT NULL
),
snapshots AS (
    SELECT tourney_id, name, min(rank) AS rank FROM snapshot_rows GROUP BY tourney_id, name
),
elo_next AS (
    SELECT d.ranking_date, (SELECT min(e.date) FROM events e WHERE e.date >= d.ranking_date) AS event_date
    FROM (SELECT DISTINCT ranking_date FROM name_lists WHERE source = 'elo') d
),
elo_rows AS (
    SELECT e.tourney_id, l.name, l.rank, l.country_name
    FROM name_lists l
    JOIN elo_next n ON n.ranking_date = l.ranking_date
    JOIN events e ON e.date = n.event_date
    WHERE l.source = 'elo' AND date_diff('day', n.ranking_date, n.event_date) <= 31
),
elo AS (
    SELECT tourney_id, name, min(rank) AS rank, min(country_name) AS country_name
    FROM elo_rows WHERE name IS NOT NULL GROUP BY tourney_id, name
),
resolved AS (
    SELECT m.tourney_id, m.tourney_name, m.date, m.match_num, m.winner_id, m.loser_id,
           m.winner_name, m.loser_name,
           CAST(coalesce(m.winner_seed, m.winner_rank, sw.rank, ew.rank) AS INTEGER) AS winner_rank,
           CAST(coalesce(m.loser_seed, m.loser_rank, sl.rank, el.rank) AS INTEGER) AS loser_rank,
           m.round, m.score,
           coalesce(m.winner_seed, m.winner_rank) AS winner_feed_rank,
           coalesce(m.loser_seed, m.loser_rank) AS loser_feed_rank
    FROM merged m
    LEFT JOIN snapshots sw ON sw.tourney_id = m.tourney_id AND sw.name = m.winner_name
    LEFT JOIN snapshots sl ON sl.tourney_id = m.tourney_id AND sl.name = m.loser_name
    LEFT JOIN elo ew ON ew.tourney_id = m.tourney_id AND ew.name = m.winner_name
    LEFT JOIN elo el ON el.tourney_id = m.tourney_id AND el.name = m.loser_name
),
canonical_one AS (
    SELECT * REPLACE (CASE tourney_name WHEN 'Us Open' THEN 'US Open'
                                        WHEN 'Australian Open-2' THEN 'Australian Open'
                                        ELSE tourney_name END AS tourney_name),
           CASE round WHEN 'R128' THEN 1 WHEN 'R64' THEN 2 WHEN 'R32' THEN 3 WHEN 'R16' THEN 4
                      WHEN 'QF' THEN 5 WHEN 'SF' THEN 6 WHEN 'F' THEN 7 END AS round_ord
    FROM resolved
    QUALIFY row_number() OVER (PARTITION BY tourney_id, match_num ORDER BY winner_rank) = 1
),
canonical AS (
    SELECT tourney_id, tourney_name, date, match_num,
           row_number() OVER (ORDER BY date, round_ord NULLS FIRST, tourney_id, match_num) AS match_seq,
           winner_id, loser_id, winner_name, loser_name, winner_rank, loser_rank, round, round_ord,
           score, winner_feed_rank, loser_feed_rank
    FROM canonical_one
),
results AS (
    SELECT tourney_id, tourney_name, date, match_num, winner_id AS player_id, loser_id AS opp_id,
           winner_name AS name, loser_name AS opp_name, winner_rank AS rank, loser_rank AS opp_rank,
           round, round_ord, score, 'winner' AS result
    FROM canonical
    UNION ALL
    SELECT tourney_id, tourney_name, date, match_num, loser_id, winner_id, loser_name, winner_name,
           loser_rank, winner_rank, round, round_ord, score, 'loser'
    FROM canonical
),
rates AS (
    SELECT CAST(rank AS INTEGER) AS rank,
           count(*) FILTER (WHERE result = 'winner') AS wins,
           count(*) FILTER (WHERE result = 'loser') AS losses,
           count(*) FILTER (WHERE result = 'winner') / count(*) AS win_rate
    FROM results WHERE rank BETWEEN 1 AND 100 GROUP BY rank
),
moments AS (
    SELECT count(*) AS n, avg(rank) AS mr, avg(sqrt(rank)) AS ms, avg(win_rate) AS my,
           var_pop(rank) AS srr, var_pop(sqrt(rank)) AS sss, covar_pop(rank, sqrt(rank)) AS srs,
           covar_pop(rank, win_rate) AS sry, covar_pop(sqrt(rank), win_rate) AS ssy
    FROM rates
),
solved AS (
    SELECT n, mr, ms, my,
           (sss * sry - srs * ssy) / (srr * sss - srs * srs) AS b1,
           (srr * ssy - srs * sry) / (srr * sss - srs * srs) AS b2
    FROM moments
),
fit AS (
    SELECT my - b1 * mr - b2 * ms AS b0, b1, b2, CAST(n AS BIGINT) AS n_ranks FROM solved
),
fitted AS (
    SELECT CAST(r.range AS INTEGER) AS rank, f.b0 + f.b1 * r.range + f.b2 * sqrt(r.range) AS fitted
    FROM range(1, 101) r CROSS JOIN fit f
),
curve AS (
    SELECT f.rank, rt.wins, rt.losses, rt.win_rate, f.fitted,
           1 + 99 * (f.fitted - x.lo) / (x.hi - x.lo) AS win_points, -f.rank / 2.0 AS lose_points
    FROM fitted f
    CROSS JOIN (SELECT min(fitted) AS lo, max(fitted) AS hi FROM fitted) x
    LEFT JOIN rates rt ON rt.rank = f.rank
),
scored_base AS (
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
                     ELSE 0 END AS INTEGER) AS bonus
    FROM results r LEFT JOIN curve c ON c.rank = r.opp_rank
),
note_ioc AS (
    SELECT name, min(ioc) AS ioc FROM player_notes WHERE ioc IS NOT NULL GROUP BY name
),
country_lookup AS (
    SELECT ioc, coalesce(min(country) FILTER (WHERE kind = 'override'),
                         min(country) FILTER (WHERE kind = 'iso')) AS country
    FROM country_names GROUP BY ioc
),
bio AS (
    SELECT b.*,
           CASE WHEN mr.dob BETWEEN 10000101 AND 99991231
                THEN CAST(try_strptime(lpad(CAST(mr.dob AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE)
           END AS dob,
           coalesce(n.ioc, mr.ioc) AS ioc, mr.height, mr.hand
    FROM scored_base b
    LEFT JOIN merged_registry mr ON mr.player_id = b.player_id AND mr.name = b.name
    LEFT JOIN note_ioc n ON n.name = b.name
),
scored AS (
    SELECT b.tourney_id, b.tourney_name, b.date, b.match_num, b.player_id, b.opp_id, b.name,
           b.opp_name, b.rank, b.opp_rank, b.round, b.round_ord, b.score, b.result, b.points,
           b.bonus, b.dob, b.ioc, cl.country, b.height, b.hand
    FROM bio b LEFT JOIN country_lookup cl ON cl.ioc = b.ioc
),
player_board AS (
    SELECT *, victory_points + bonus_points AS total_points,
           CASE WHEN victories + defeats > 0 THEN victories / (victories + defeats) END AS win_pct,
           year(dob) AS birth_year
    FROM (SELECT name, dob, country, sum(points) AS victory_points,
                 CAST(sum(bonus) AS BIGINT) AS bonus_points,
                 count(*) FILTER (WHERE points > 0) AS victories,
                 count(*) FILTER (WHERE points < 0) AS defeats,
                 count(*) FILTER (WHERE round = 'F' AND result = 'winner') AS titles,
                 count(*) FILTER (WHERE round = 'F') AS finals,
                 count(*) FILTER (WHERE round = 'SF') AS semis,
                 count(*) FILTER (WHERE round = 'QF') AS quarters,
                 count(*) FILTER (WHERE round = 'R16') AS r16,
                 count(*) FILTER (WHERE round = 'R32') AS r32,
                 count(*) FILTER (WHERE round = 'R64') AS r64,
                 count(*) FILTER (WHERE round = 'R128') AS r128,
                 max(date) AS last_date
          FROM scored GROUP BY name, dob, country)
),
country_board AS (
    SELECT *, victory_points + bonus_points AS total_points
    FROM (SELECT country, sum(greatest(points, 0)) AS victory_points,
                 CAST(sum(bonus) AS BIGINT) AS bonus_points,
                 count(*) FILTER (WHERE points > 0) AS victories,
                 coalesce(sum(points + bonus) FILTER (WHERE points > 0 AND tourney_name = 'Australian Open'), 0) AS australian,
                 coalesce(sum(points + bonus) FILTER (WHERE points > 0 AND tourney_name = 'Roland Garros'), 0) AS french,
                 coalesce(sum(points + bonus) FILTER (WHERE points > 0 AND tourney_name = 'Wimbledon'), 0) AS wimbledon,
                 coalesce(sum(points + bonus) FILTER (WHERE points > 0 AND tourney_name = 'US Open'), 0) AS us,
                 count(*) FILTER (WHERE round = 'F' AND result = 'winner') AS titles,
                 count(*) FILTER (WHERE round = 'F') AS finals,
                 count(*) FILTER (WHERE round = 'SF') AS semis,
                 count(*) FILTER (WHERE round = 'QF') AS quarters
          FROM scored GROUP BY country)
)
