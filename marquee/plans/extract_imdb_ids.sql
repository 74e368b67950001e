WITH links AS (
  SELECT rec_pos,
         CASE WHEN json_type(record, '$."imdb_link"') = 'VARCHAR' THEN record ->> '$."imdb_link"' END AS imdb_link
  FROM film_infobox
)
SELECT rec_pos, imdb_link, nullif(regexp_extract(imdb_link, 'tt[0-9]{7}'), '') AS imdb_id
FROM links
