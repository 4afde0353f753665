WITH {scored}
SELECT DISTINCT ranking_date, rank, name FROM (
    SELECT ranking_date, rank, name FROM official
    UNION ALL
    SELECT ranking_date, rank, name FROM name_lists WHERE source = 'legacy')
