WITH {scored}
SELECT source, tourney_id, name, n_ranks, min_rank, max_rank FROM (
    SELECT 'official' AS source, tourney_id, name, count(DISTINCT rank) AS n_ranks,
           min(rank) AS min_rank, max(rank) AS max_rank
    FROM snapshot_rows WHERE name IS NOT NULL GROUP BY tourney_id, name
    UNION ALL
    SELECT 'elo', tourney_id, name, count(DISTINCT rank), min(rank), max(rank)
    FROM elo_rows WHERE name IS NOT NULL GROUP BY tourney_id, name)
WHERE n_ranks > 1
