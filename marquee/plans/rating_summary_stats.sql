SELECT CAST(count(rating) AS BIGINT) AS count,
       avg(rating) AS mean,
       stddev_samp(rating) AS std,
       min(rating) AS min,
       quantile_cont(rating, 0.25) AS q25,
       quantile_cont(rating, 0.5) AS q50,
       quantile_cont(rating, 0.75) AS q75,
       max(rating) AS max
FROM film_ratings
WHERE rating IS NOT NULL
