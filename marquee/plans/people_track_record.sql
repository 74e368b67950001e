WITH rated AS (
{movies_with_rating_counts}
), films AS (
  SELECT kaggle_id, max(revenue) AS revenue, min(year(release_date)) AS first_year, max(year(release_date)) AS last_year,
         max(rating_0_5 + rating_1_0 + rating_1_5 + rating_2_0 + rating_2_5
             + rating_3_0 + rating_3_5 + rating_4_0 + rating_4_5 + rating_5_0) AS ratings,
         max(0.5 * rating_0_5 + rating_1_0 + 1.5 * rating_1_5 + 2 * rating_2_0 + 2.5 * rating_2_5
             + 3 * rating_3_0 + 3.5 * rating_3_5 + 4 * rating_4_0 + 4.5 * rating_4_5 + 5 * rating_5_0) AS stars
  FROM rated WHERE kaggle_id IS NOT NULL GROUP BY kaggle_id
), listed AS (
  SELECT kaggle_id, 'director' AS role, unnest(director) AS name FROM rated
  UNION ALL SELECT kaggle_id, 'writers', unnest(writers) FROM rated
  UNION ALL SELECT kaggle_id, 'producers', unnest(producers) FROM rated
  UNION ALL SELECT kaggle_id, 'composers', unnest(composers) FROM rated
  UNION ALL SELECT kaggle_id, 'editors', unnest(editors) FROM rated
  UNION ALL SELECT kaggle_id, 'cinematography', unnest(cinematography) FROM rated
  UNION ALL SELECT kaggle_id, 'starring', unnest(starring) FROM rated
), credits AS (
  SELECT DISTINCT kaggle_id, role, regexp_replace(name, '^[\s\x{00A0}\x{2007}\x{202F}]+|[\s\x{00A0}\x{2007}\x{202F}]+$', '', 'g') AS person
  FROM listed
)
SELECT person, role, count(*) AS films, CAST(min(first_year) AS INTEGER) AS first_year, CAST(max(last_year) AS INTEGER) AS last_year,
       sum(revenue) AS revenue, CAST(sum(ratings) AS BIGINT) AS ratings,
       CASE WHEN sum(ratings) > 0 THEN CAST(sum(stars) AS DOUBLE) / sum(ratings) END AS mean_rating
FROM credits JOIN films USING (kaggle_id) WHERE person <> '' GROUP BY person, role
