SELECT movieId,
  CAST(CASE WHEN count_if(rating = 0.5) > 0 THEN count_if(rating = 0.5 AND userId IS NOT NULL) END AS BIGINT) AS rating_0_5,
  CAST(CASE WHEN count_if(rating = 1.0) > 0 THEN count_if(rating = 1.0 AND userId IS NOT NULL) END AS BIGINT) AS rating_1_0,
  CAST(CASE WHEN count_if(rating = 1.5) > 0 THEN count_if(rating = 1.5 AND userId IS NOT NULL) END AS BIGINT) AS rating_1_5,
  CAST(CASE WHEN count_if(rating = 2.0) > 0 THEN count_if(rating = 2.0 AND userId IS NOT NULL) END AS BIGINT) AS rating_2_0,
  CAST(CASE WHEN count_if(rating = 2.5) > 0 THEN count_if(rating = 2.5 AND userId IS NOT NULL) END AS BIGINT) AS rating_2_5,
  CAST(CASE WHEN count_if(rating = 3.0) > 0 THEN count_if(rating = 3.0 AND userId IS NOT NULL) END AS BIGINT) AS rating_3_0,
  CAST(CASE WHEN count_if(rating = 3.5) > 0 THEN count_if(rating = 3.5 AND userId IS NOT NULL) END AS BIGINT) AS rating_3_5,
  CAST(CASE WHEN count_if(rating = 4.0) > 0 THEN count_if(rating = 4.0 AND userId IS NOT NULL) END AS BIGINT) AS rating_4_0,
  CAST(CASE WHEN count_if(rating = 4.5) > 0 THEN count_if(rating = 4.5 AND userId IS NOT NULL) END AS BIGINT) AS rating_4_5,
  CAST(CASE WHEN count_if(rating = 5.0) > 0 THEN count_if(rating = 5.0 AND userId IS NOT NULL) END AS BIGINT) AS rating_5_0
FROM film_ratings
WHERE movieId IS NOT NULL AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
GROUP BY movieId
