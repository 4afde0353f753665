WITH {scored}
SELECT name, tourney_id, sum(points + bonus) AS total FROM scored GROUP BY name, tourney_id
