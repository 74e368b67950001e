SELECT movieId, CAST(count(DISTINCT userId) AS DOUBLE) AS raters
FROM film_ratings
WHERE movieId IS NOT NULL
GROUP BY movieId
