WITH films AS (
  SELECT rec_pos, record,
         nullif(regexp_extract(CASE WHEN json_type(record, '$."imdb_link"') = 'VARCHAR'
                                    THEN record ->> '$."imdb_link"' END, 'tt[0-9]{7}'), '') AS imdb_id
  FROM film_infobox
  WHERE (list_contains(json_keys(record), 'Director') OR list_contains(json_keys(record), 'Directed by'))
    AND list_contains(json_keys(record), 'imdb_link')
    AND NOT list_contains(json_keys(record), 'No. of episodes')
)
SELECT f.imdb_id, f.rec_pos,
       CASE WHEN json_type(record, '$."url"') = 'VARCHAR' THEN record ->> '$."url"' END AS url,
       CASE WHEN json_type(record, '$."title"') = 'VARCHAR' THEN record ->> '$."title"' END AS title
FROM films f JOIN (SELECT imdb_id, min(rec_pos) AS rec_pos FROM films GROUP BY imdb_id) w ON f.rec_pos = w.rec_pos
