WITH kept AS (SELECT * FROM film_metadata WHERE adult = 'False')
SELECT 'budget' AS column_name,
       CAST(count(*) FILTER (WHERE budget IS NOT NULL AND NOT regexp_full_match(budget, '-?[0-9]+')) AS BIGINT) AS bad_values,
       CAST(count(*) FILTER (WHERE budget IS NULL) AS BIGINT) AS null_values
FROM kept
UNION ALL
SELECT 'id',
       CAST(count(*) FILTER (WHERE id IS NOT NULL AND NOT regexp_full_match(trim(id), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS BIGINT),
       CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT)
FROM kept
UNION ALL
SELECT 'popularity',
       CAST(count(*) FILTER (WHERE popularity IS NOT NULL AND NOT regexp_full_match(trim(popularity), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS BIGINT),
       CAST(count(*) FILTER (WHERE popularity IS NULL) AS BIGINT)
FROM kept
UNION ALL
SELECT 'release_date',
       CAST(count(*) FILTER (WHERE release_date IS NOT NULL AND (NOT regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                                               OR try_strptime(release_date, '%Y-%m-%d') IS NULL)) AS BIGINT),
       CAST(count(*) FILTER (WHERE release_date IS NULL) AS BIGINT)
FROM kept
