SELECT movieId, CAST(count(*) AS DOUBLE) AS ratings
FROM film_ratings
WHERE movieId IS NOT NULL
GROUP BY movieId
ORDER BY count(*) DESC, movieId
LIMIT 20
