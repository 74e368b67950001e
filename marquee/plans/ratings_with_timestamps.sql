SELECT userId, movieId, rating,
       TIMESTAMP '1970-01-01 00:00:00' + to_seconds("timestamp") AS "timestamp"
FROM film_ratings
