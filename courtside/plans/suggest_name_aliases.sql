WITH asked AS (
    SELECT id AS secondary_id, CAST(try_strptime(CAST(birthdate AS VARCHAR), '%Y%m%d') AS DATE) AS born,
           array_to_string(list_transform(string_split(replace(replace(player, '-', ' '), '''', ''), ' '),
                           lambda w: upper(w[1]) || lower(w[2:])), ' ') AS alias
    FROM secondary_registry
),
listed AS (
    SELECT player_id, name_first || ' ' || name_last AS name,
           CAST(try_strptime(CAST(dob AS VARCHAR), '%Y%m%d') AS DATE) AS born
    FROM player_registry
    WHERE name_first IS NOT NULL AND name_last IS NOT NULL
),
pairs AS (
    SELECT a.secondary_id, a.alias, l.player_id, l.name,
           levenshtein(regexp_replace(lower(strip_accents(a.alias)), '[^\p{L}\p{Nd}]', '', 'g'),
                       regexp_replace(lower(strip_accents(l.name)), '[^\p{L}\p{Nd}]', '', 'g')) AS distance
    FROM asked a JOIN listed l ON l.born = a.born
    WHERE a.alias NOT IN (SELECT name FROM listed) AND a.alias NOT IN (SELECT alias FROM name_aliases)
      AND regexp_matches(a.alias, '[\p{L}\p{Nd}]') AND regexp_matches(l.name, '[\p{L}\p{Nd}]')
)
SELECT secondary_id, alias, player_id, name, CAST(distance AS INTEGER) AS distance
FROM pairs WHERE distance <= 2
