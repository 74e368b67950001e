SELECT CAST(DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER) AS DATE) AS day,
       rating,
       CAST(count(*) AS BIGINT) AS ratings
FROM film_ratings
WHERE "timestamp" IS NOT NULL AND rating IS NOT NULL
GROUP BY 1, 2
