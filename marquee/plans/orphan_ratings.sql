WITH ids AS (
  SELECT DISTINCT CAST(CAST(trim(id) AS DOUBLE) AS BIGINT) AS movieId
  FROM film_metadata
  WHERE adult = 'False' AND regexp_full_match(trim(id), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
)
SELECT r.movieId, CAST(count(*) AS BIGINT) AS ratings
FROM film_ratings r
WHERE r.movieId IS NOT NULL AND r.movieId NOT IN (SELECT movieId FROM ids)
GROUP BY r.movieId
