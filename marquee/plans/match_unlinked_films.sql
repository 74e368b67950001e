WITH listed AS (
  SELECT imdb_id, id, title, original_title, release_date FROM film_metadata WHERE adult = 'False'
), keyed AS (
  SELECT DISTINCT TRY_CAST(id AS BIGINT) AS kaggle_id, year(CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE)) AS year,
         trim(regexp_replace(lower(unnest([title, original_title])), '[\s\x{00A0}\x{2007}\x{202F}]+', ' ', 'g')) AS key
  FROM listed WHERE regexp_full_match(id, '[0-9]+')
), records AS (
  SELECT rec_pos, record ->> '$."title"' AS title, TRY_CAST(record ->> '$."year"' AS BIGINT) AS year,
         nullif(regexp_extract(CASE WHEN json_type(record, '$."imdb_link"') = 'VARCHAR'
                                    THEN record ->> '$."imdb_link"' END, 'tt[0-9]{7}'), '') AS imdb_id
  FROM film_infobox
  WHERE (list_contains(json_keys(record), 'Director') OR list_contains(json_keys(record), 'Directed by'))
    AND NOT list_contains(json_keys(record), 'No. of episodes')
)
SELECT r.rec_pos, k.kaggle_id, r.title, count(*) OVER (PARTITION BY r.rec_pos) AS candidates
FROM records r JOIN keyed k
  ON k.year = r.year AND k.key <> ''
 AND k.key = trim(regexp_replace(lower(r.title), '[\s\x{00A0}\x{2007}\x{202F}]+', ' ', 'g'))
WHERE NOT EXISTS (SELECT 1 FROM listed l WHERE l.imdb_id = r.imdb_id)
