WITH {scored}
SELECT metric, CAST(value AS BIGINT) AS value FROM (
    SELECT 'primary_matches' AS metric, (SELECT count(*) FROM primary_matches) AS value
    UNION ALL SELECT 'secondary_matches', (SELECT count(*) FROM secondary_matches)
    UNION ALL SELECT 'merged_matches', (SELECT count(*) FROM merged)
    UNION ALL SELECT 'canonical_matches', (SELECT count(*) FROM canonical)
    UNION ALL SELECT 'player_results', (SELECT count(*) FROM results)
    UNION ALL SELECT 'scored_rows', (SELECT count(*) FROM scored)
    UNION ALL SELECT 'crosswalk_matched', (SELECT count(*) FROM crosswalk WHERE matched)
    UNION ALL SELECT 'crosswalk_minted', (SELECT count(*) FROM crosswalk WHERE NOT matched)
    UNION ALL SELECT 'lost_namesakes', (SELECT count(*) FROM crosswalk WHERE lost))
