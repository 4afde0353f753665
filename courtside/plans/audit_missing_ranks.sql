WITH {scored}
SELECT tourney_id, CAST(substr(tourney_id, 1, 4) AS INTEGER) AS season,
       count(*) AS matches,
       count(*) FILTER (WHERE winner_feed_rank IS NULL OR loser_feed_rank IS NULL) AS missing_before,
       count(*) FILTER (WHERE winner_rank IS NULL OR loser_rank IS NULL) AS missing_after
FROM canonical GROUP BY tourney_id
