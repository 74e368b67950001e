SELECT 'adult' AS column_name, adult AS value, CAST(count(*) AS BIGINT) AS rows FROM film_metadata GROUP BY adult
UNION ALL
SELECT 'video' AS column_name, video AS value, CAST(count(*) AS BIGINT) AS rows FROM film_metadata GROUP BY video
