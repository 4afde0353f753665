WITH {scored}
, pairs AS (
    SELECT name, opp_name, count(*) AS meetings, count(*) FILTER (WHERE result = 'winner') AS wins,
           count(*) - count(*) FILTER (WHERE result = 'winner') AS losses,
           min(year(date)) AS first_year, max(year(date)) AS last_year
    FROM scored WHERE score IS NOT NULL AND score <> 'W/O' AND round = 'F'
    GROUP BY name, opp_name),
kept AS (
    SELECT * FROM pairs
    WHERE (wins > losses OR (wins = losses AND name > opp_name)) AND meetings >= 3)
SELECT rank() OVER (ORDER BY meetings DESC) AS rank, name, opp_name, meetings, wins, losses,
       first_year, last_year
FROM kept
