WITH films AS (
  SELECT rec_pos, record,
         nullif(regexp_extract(CASE WHEN json_type(record, '$."imdb_link"') = 'VARCHAR'
                                    THEN record ->> '$."imdb_link"' END, 'tt[0-9]{7}'), '') AS imdb_id
  FROM film_infobox
  WHERE (list_contains(json_keys(record), 'Director') OR list_contains(json_keys(record), 'Directed by'))
    AND list_contains(json_keys(record), 'imdb_link')
    AND NOT list_contains(json_keys(record), 'No. of episodes')
), firsts AS (
  SELECT f.* FROM films f JOIN (SELECT imdb_id, min(rec_pos) AS rec_pos FROM films GROUP BY imdb_id) w
    ON f.rec_pos = w.rec_pos
), meta AS (
  SELECT imdb_id, title,
         CASE WHEN regexp_full_match(trim(id), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trunc(CAST(trim(id) AS DOUBLE)) AS BIGINT) END AS kaggle_id
  FROM film_metadata WHERE adult = 'False'
), movies AS (
  SELECT f.imdb_id, m.kaggle_id, m.title, f.record
  FROM firsts f JOIN meta m ON f.imdb_id IS NOT DISTINCT FROM m.imdb_id
), counted AS (
  SELECT movieId, rating, count(*) AS n
  FROM film_ratings
  WHERE movieId IS NOT NULL AND userId IS NOT NULL AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
  GROUP BY movieId, rating
)
SELECT CASE WHEN json_type(record, '$."Language"') = 'VARCHAR' THEN record ->> '$."Language"' END AS language,
       CASE WHEN json_type(record, '$."Language"') = 'ARRAY'
            THEN list_transform(CAST(json_extract(record, '$."Language"') AS JSON[]),
                                lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$'
                                               WHEN json_type(x) = 'NULL' THEN NULL ELSE CAST(x AS VARCHAR) END) END AS language_list,
       CAST(count(*) AS BIGINT) AS rows
FROM movies
GROUP BY 1, 2
