WITH kept AS (SELECT * EXCLUDE (adult) FROM film_metadata WHERE adult = 'False' AND id IS NOT NULL)
SELECT id, CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM kept k2 WHERE k2.id = k.id)) AS BIGINT) AS distinct_rows
FROM kept k
GROUP BY id
HAVING count(*) > 1
