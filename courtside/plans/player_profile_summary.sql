WITH {scored}
SELECT name, dob, country, height, hand, victory_points + bonus_points AS total_points, victory_points, bonus_points, victories, defeats,
       CASE WHEN victories + defeats > 0 THEN victories / (victories + defeats) END AS win_pct
FROM (SELECT name, dob, country, height, hand, sum(points) AS victory_points, CAST(sum(bonus) AS BIGINT) AS bonus_points,
           count(*) FILTER (WHERE points > 0) AS victories, count(*) FILTER (WHERE points < 0) AS defeats
      FROM scored GROUP BY name, dob, country, height, hand)
