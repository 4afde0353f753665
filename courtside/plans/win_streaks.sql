WITH {scored},
sides AS (
  SELECT unnest(['All', tourney_name]) AS scope, name, dob, country, date, round_ord, result, tourney_id, match_num, points
  FROM scored WHERE points <> 0
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE points < 0) OVER (
      PARTITION BY scope, name, dob, country
      ORDER BY date, round_ord ASC NULLS LAST, result DESC, tourney_id, match_num ROWS UNBOUNDED PRECEDING) AS stretch,
    count(*) FILTER (WHERE points < 0) OVER (PARTITION BY scope, name, dob, country) AS defeats
  FROM sides
),
streaks AS (
  SELECT scope, name, dob, country, stretch, count(*) AS victories, min(date) AS first_date, max(date) AS last_date,
    stretch = any_value(defeats) AS running
  FROM numbered WHERE points > 0 GROUP BY scope, name, dob, country, stretch
)
SELECT scope, row_number() OVER (PARTITION BY scope ORDER BY victories DESC, first_date, name ASC NULLS LAST,
    dob ASC NULLS LAST, country ASC NULLS LAST, stretch) AS position,
  name, dob, country, victories, first_date, last_date, running
FROM streaks QUALIFY position <= 25
