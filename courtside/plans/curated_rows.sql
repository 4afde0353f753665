-- Clauses of the men's scored build that differ when a curator's tables are used.
fixes AS (
    SELECT alias, min(name) AS fixed FROM name_aliases GROUP BY alias
),
spelling AS (
    SELECT raw, coalesce(f.fixed, s.name) AS name
    FROM (SELECT DISTINCT raw, array_to_string(list_transform(string_split(replace(replace(raw, '-', ' '), '''', ''), ' '),
                 lambda w: upper(w[1]) || lower(w[2:])), ' ') AS name
          FROM (SELECT winner_name AS raw FROM secondary_feed UNION ALL SELECT loser_name FROM secondary_feed
                UNION ALL SELECT player FROM secondary_registry)) s
    LEFT JOIN fixes f ON f.alias = s.name
),
secondary_matches AS (
    SELECT tourney_id, tourney_name, date, match_num,
           CAST(winner_id AS VARCHAR) AS winner_id, CAST(loser_id AS VARCHAR) AS loser_id,
           w.name AS winner_name, l.name AS loser_name,
           TRY_CAST(winner_seed AS INTEGER) AS winner_seed, TRY_CAST(loser_seed AS INTEGER) AS loser_seed,
           winner_rank, loser_rank, round, score
    FROM (SELECT *, CAST(try_strptime(CAST(tourney_date AS VARCHAR), '%Y%m%d') AS DATE) AS date
          FROM secondary_feed WHERE tourney_level = 'G') m
    LEFT JOIN spelling w ON w.raw = m.winner_name
    LEFT JOIN spelling l ON l.raw = m.loser_name
    WHERE date > DATE '1968-03-01'
),
secondary_names AS (
    SELECT id, s.name, birthdate, hand, ioc, height
    FROM secondary_registry r LEFT JOIN spelling s ON s.raw = r.player
),
feed_ids AS (
    SELECT secondary_id, min(s.name) AS feed_name
    FROM (SELECT CAST(winner_id AS VARCHAR) AS secondary_id, winner_name AS raw FROM secondary_feed
          UNION ALL
          SELECT CAST(loser_id AS VARCHAR), loser_name FROM secondary_feed) f
    LEFT JOIN spelling s ON s.raw = f.raw
    WHERE secondary_id IS NOT NULL
    GROUP BY secondary_id
),
snapshots AS (
    SELECT c.tourney_id, h.name, min(h.rank) AS rank
    FROM (SELECT ranking_date, name, rank FROM official
          UNION ALL SELECT ranking_date, name, rank FROM name_lists WHERE source = 'legacy') h
    JOIN snapshot_calendar c ON c.source = 'official'
         AND CAST(try_strptime(CAST(c.issue_date AS VARCHAR), '%Y%m%d') AS DATE) = h.ranking_date
    WHERE h.name IS NOT NULL
    GROUP BY c.tourney_id, h.name
),
elo AS (
    SELECT c.tourney_id, l.name, min(l.rank) AS rank, min(l.country_name) AS country_name
    FROM name_lists l
    JOIN snapshot_calendar c ON c.source = 'elo'
         AND CAST(try_strptime(CAST(c.issue_date AS VARCHAR), '%Y%m%d') AS DATE) = l.ranking_date
    WHERE l.source = 'elo' AND l.name IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM elo_exclusions x WHERE x.name = l.name AND x.country_name = l.country_name
                      AND x.tourney_id = c.tourney_id)
    GROUP BY c.tourney_id, l.name
)
