WITH checked AS (
    SELECT *, CASE WHEN NOT (tourney_date BETWEEN 10000101 AND 99991231)
                        OR try_strptime(lpad(CAST(tourney_date AS VARCHAR), 8, '0'), '%Y%m%d') IS NULL
                        OR tourney_date IS NULL THEN 'bad_date'
                   WHEN winner_id IS NULL OR loser_id IS NULL THEN 'missing_id'
                   WHEN winner_id = loser_id THEN 'self_match'
                   WHEN round IS NULL OR round NOT IN ('R128', 'R64', 'R32', 'R16', 'QF', 'SF', 'F') THEN 'bad_round'
              END AS rule,
              row_number() OVER (PARTITION BY tourney_id, tourney_name, surface, draw_size, tourney_level, tourney_date, match_num, winner_id, winner_seed, winner_entry, winner_name, winner_hand, winner_ht, winner_ioc, winner_age, loser_id, loser_seed, loser_entry, loser_name, loser_hand, loser_ht, loser_ioc, loser_age, winner_rank, winner_rank_points, loser_rank, loser_rank_points, score, best_of, round, minutes, source_file, ingested_at ORDER BY ingested_at) AS copy
    FROM match_feed)
SELECT tourney_id, match_num, ingested_at, coalesce(rule, 'duplicate') AS reason
FROM checked WHERE rule IS NOT NULL OR copy > 1
