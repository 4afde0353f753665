WITH {scored},
issues AS (
  SELECT d AS issued, row_number() OVER (ORDER BY d) AS issue,
    coalesce(date_diff('day', d, lead(d) OVER (ORDER BY d)), 0) AS days
  FROM (SELECT DISTINCT ranking_date AS d FROM official WHERE ranking_date IS NOT NULL)
),
listed AS (
  SELECT player_id, issued, issue, any_value(days) AS days, min(rank) AS rank, any_value(name) AS name
  FROM official JOIN issues ON ranking_date = issued WHERE player_id IS NOT NULL GROUP BY ALL
),
runs AS (
  SELECT player_id, sum(days) AS days FROM (
    SELECT player_id, days, issue - row_number() OVER (PARTITION BY player_id ORDER BY issue) AS run FROM listed WHERE rank <= 10)
  GROUP BY player_id, run
)
SELECT player_id, any_value(name) AS name, count(*) AS issues, min(rank) AS best_rank, arg_min(issued, (rank, issued)) AS best_date,
  coalesce(sum(days) FILTER (WHERE rank = 1), 0) AS days_first, coalesce(sum(days) FILTER (WHERE rank <= 10), 0) AS days_top10,
  coalesce(sum(days) FILTER (WHERE rank <= 100), 0) AS days_top100,
  coalesce((SELECT max(r.days) FROM runs r WHERE r.player_id = listed.player_id), 0) AS longest_top10
FROM listed GROUP BY player_id
