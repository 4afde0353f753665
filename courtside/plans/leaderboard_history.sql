WITH {scored},
gains AS (SELECT name, dob, country, date, sum(points + bonus) AS gained FROM scored GROUP BY ALL),
dates AS (SELECT date, row_number() OVER (ORDER BY date) AS n FROM (SELECT DISTINCT date FROM gains)),
totals AS (
  SELECT d.date, d.n, g.name, g.dob, g.country, sum(g.gained) AS total_points,
    coalesce(sum(g.gained) FILTER (WHERE g.date = d.date), 0) AS gained
  FROM dates d JOIN gains g ON g.date <= d.date GROUP BY ALL
),
boards AS (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY round(total_points, 6) DESC, name ASC NULLS LAST,
    dob ASC NULLS LAST, country ASC NULLS LAST) AS position
  FROM totals QUALIFY position <= 25
)
SELECT b.date, b.position, b.name, b.dob, b.country, b.total_points, b.gained, p.position AS previous_position
FROM boards b LEFT JOIN boards p ON p.n = b.n - 1 AND p.name IS NOT DISTINCT FROM b.name
  AND p.dob IS NOT DISTINCT FROM b.dob AND p.country IS NOT DISTINCT FROM b.country
