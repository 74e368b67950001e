WITH films AS (
  SELECT rec_pos,
         CASE WHEN json_type(record, '$."imdb_link"') = 'VARCHAR' THEN record ->> '$."imdb_link"' END AS imdb_link
  FROM film_infobox
  WHERE (list_contains(json_keys(record), 'Director') OR list_contains(json_keys(record), 'Directed by'))
    AND list_contains(json_keys(record), 'imdb_link')
    AND NOT list_contains(json_keys(record), 'No. of episodes')
)
SELECT nullif(regexp_extract(imdb_link, 'tt[0-9]{7}'), '') AS imdb_id, min(rec_pos) AS rec_pos
FROM films
GROUP BY 1
