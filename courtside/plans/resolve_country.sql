WITH {scored}
SELECT r.ioc, c.country
FROM (SELECT DISTINCT ioc FROM player_registry) r LEFT JOIN country_lookup c ON c.ioc = r.ioc
