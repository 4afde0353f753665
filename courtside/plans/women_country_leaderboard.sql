-- Top 25 countries by women's slam points; a walkover's bonus is in no tournament column.
WITH {women},
country_lookup AS (
    SELECT ioc, coalesce(min(country) FILTER (WHERE kind = 'override'),
                         min(country) FILTER (WHERE kind = 'iso')) AS country
    FROM country_names GROUP BY ioc
),
board AS (
    SELECT c.country, sum(greatest(points, 0)) AS victory_points, CAST(sum(bonus) AS BIGINT) AS bonus_points,
           count(*) FILTER (WHERE points > 0) AS victories,
           coalesce(sum(points + bonus) FILTER (WHERE points > 0 AND tourney_name = 'Australian Open'), 0) AS australian,
           coalesce(sum(points + bonus) FILTER (WHERE points > 0 AND tourney_name = 'Roland Garros'), 0) AS french,
           coalesce(sum(points + bonus) FILTER (WHERE points > 0 AND tourney_name = 'Wimbledon'), 0) AS wimbledon,
           coalesce(sum(points + bonus) FILTER (WHERE points > 0 AND tourney_name = 'US Open'), 0) AS us
    FROM w_scored w LEFT JOIN country_lookup c ON c.ioc = w.ioc GROUP BY c.country
)
SELECT row_number() OVER (ORDER BY round(victory_points + bonus_points, 6) DESC, country ASC NULLS LAST) AS position,
       country, victory_points + bonus_points AS total_points, victory_points, bonus_points, victories,
       australian, french, wimbledon, us
FROM board ORDER BY position LIMIT 25
