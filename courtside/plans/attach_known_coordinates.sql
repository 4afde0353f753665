WITH {scored}
, year_end AS (
    SELECT o.ranking_date AS rank_date, o.rank, o.player_id, p.name_first || ' ' || p.name_last AS name,
           CASE WHEN p.dob BETWEEN 10000101 AND 99991231
                THEN CAST(try_strptime(lpad(CAST(p.dob AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) END AS dob,
           p.hand, p.ioc, p.height
    FROM official o LEFT JOIN player_registry p ON p.player_id = o.player_id
    WHERE o.rank <= 100
      AND o.ranking_date IN (SELECT max(ranking_date) FROM official WHERE ranking_date IS NOT NULL
                             GROUP BY year(ranking_date))),
top100 AS (SELECT *, date_diff('day', dob, rank_date) / 365.25 AS age FROM year_end),
notes AS (
    SELECT name, min(struct_pack(birth_lat := birth_lat, birth_long := birth_long))
                 FILTER (WHERE birth_lat IS NOT NULL AND birth_long IS NOT NULL) AS c,
           min(birth_city) AS birth_city
    FROM player_notes WHERE name IS NOT NULL GROUP BY name),
known AS (
    SELECT t.rank_date, t.rank, t.player_id, t.name, n.c.birth_lat AS birth_lat, n.c.birth_long AS birth_long,
           n.birth_city
    FROM top100 t LEFT JOIN notes n ON n.name = t.name),
points AS (
    SELECT DISTINCT birth_lat, birth_long FROM player_notes WHERE birth_lat IS NOT NULL AND birth_long IS NOT NULL),
dist AS (
    SELECT p.birth_lat, p.birth_long, g.place_id, g.city, g.state, g.country,
           2 * 6371.0088 * asin(least(1.0, sqrt(
               pow(sin(radians(g.lat - p.birth_lat) / 2), 2)
               + cos(radians(p.birth_lat)) * cos(radians(g.lat)) * pow(sin(radians(g.long - p.birth_long) / 2), 2))))
               AS distance_km
    FROM points p CROSS JOIN gazetteer g),
nearest AS (
    SELECT * FROM dist
    QUALIFY row_number() OVER (PARTITION BY birth_lat, birth_long ORDER BY distance_km, place_id) = 1),
geocoded AS (
    SELECT birth_lat, birth_long,
           CASE WHEN distance_km <= 100 THEN place_id END AS place_id,
           CASE WHEN distance_km <= 100 THEN city END AS city,
           CASE WHEN distance_km <= 100 THEN state END AS state,
           CASE WHEN distance_km <= 100 THEN country END AS country,
           CASE WHEN distance_km <= 100 THEN distance_km END AS distance_km
    FROM nearest),
labels AS (
    SELECT k.rank_date, k.rank, k.player_id, k.name, k.birth_lat, k.birth_long,
           CASE WHEN k.birth_lat IS NOT NULL AND k.birth_long IS NOT NULL THEN
                CASE WHEN g.city IS NULL THEN NULL
                     WHEN g.country = 'United States' AND g.state IS NOT NULL
                     THEN g.city || ', ' || g.state || ', ' || g.country
                     ELSE g.city || ', ' || g.country END
                ELSE k.birth_city END AS label
    FROM known k LEFT JOIN geocoded g ON g.birth_lat = k.birth_lat AND g.birth_long = k.birth_long),
label_place AS (
    SELECT l.label, arg_min(struct_pack(lat := g.lat, long := g.long), g.place_id) AS p
    FROM (SELECT DISTINCT label FROM labels WHERE label IS NOT NULL
            AND (birth_lat IS NULL OR birth_long IS NULL)) l
    JOIN gazetteer g ON lower(trim(g.city)) = lower(trim(split_part(l.label, ',', 1)))
         AND (len(string_split(l.label, ',')) < 2
              OR lower(trim(g.country)) = lower(trim(string_split(l.label, ',')[-1])))
    GROUP BY l.label),
filled AS (
    SELECT l.rank_date, l.rank, l.player_id, l.name,
           CASE WHEN (l.birth_lat IS NULL OR l.birth_long IS NULL) AND lp.p IS NOT NULL THEN lp.p.lat ELSE l.birth_lat END AS birth_lat,
           CASE WHEN (l.birth_lat IS NULL OR l.birth_long IS NULL) AND lp.p IS NOT NULL THEN lp.p.long ELSE l.birth_long END AS birth_long,
           l.label,
           coalesce((l.birth_lat IS NULL OR l.birth_long IS NULL) AND lp.p IS NOT NULL, false) AS filled
    FROM labels l LEFT JOIN label_place lp ON lp.label = l.label)
SELECT rank_date, rank, player_id, name, birth_lat, birth_long, birth_city FROM known
