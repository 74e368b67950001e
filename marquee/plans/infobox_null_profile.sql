WITH kv AS (
  SELECT j.key AS key, j.type AS type FROM film_infobox f, json_each(f.record) j
)
SELECT key,
       CAST(count(*) FILTER (WHERE type <> 'NULL') AS BIGINT) AS non_null,
       CAST((SELECT count(*) FROM film_infobox) - count(*) FILTER (WHERE type <> 'NULL') AS BIGINT) AS nulls
FROM kv
GROUP BY key
