SELECT tourney_id, match_num,
       CASE WHEN contains(tourney_id, 'FRA') THEN substr(tourney_id, 1, 4) || '-520' || ed
            WHEN contains(tourney_id, 'GBR') THEN substr(tourney_id, 1, 4) || '-540' || ed
            WHEN contains(tourney_id, 'AUS') THEN substr(tourney_id, 1, 4) || '-'
                 || CASE WHEN (tourney_date // 100) % 100 = 12 THEN '581' ELSE '580' END || ed
            WHEN contains(tourney_id, 'USA') THEN substr(tourney_id, 1, 4) || '-560' || ed
            ELSE tourney_id END AS new_id
FROM (SELECT *, regexp_extract(tourney_id, '^\d{4}-.*-\d{4}(-\d+)$', 1) AS ed
      FROM women_feed WHERE tourney_level = 'G')
