SELECT userId, movieId, rating, "timestamp", versions
FROM (
  SELECT userId, movieId, rating, "timestamp",
         row_number() OVER (PARTITION BY userId, movieId
                            ORDER BY coalesce("timestamp", -4611686018427387904) DESC, rating DESC) AS pick,
         CAST(count(*) OVER (PARTITION BY userId, movieId) AS BIGINT) AS versions
  FROM film_ratings
  WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL
)
WHERE pick = 1
