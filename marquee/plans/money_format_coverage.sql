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
), vals AS (
  SELECT 'box_office' AS field, CASE json_type(record, '$."Box office"') WHEN 'VARCHAR' THEN record ->> '$."Box office"' WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN array_to_string(list_transform(CAST(json_extract(record, '$."Box office"') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' ELSE CAST(x AS VARCHAR) END), ' ') ELSE CAST(json_extract(record, '$."Box office"') AS VARCHAR) END AS value FROM firsts
  UNION ALL
  SELECT 'budget' AS field, CASE json_type(record, '$."Budget"') WHEN 'VARCHAR' THEN record ->> '$."Budget"' WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN array_to_string(list_transform(CAST(json_extract(record, '$."Budget"') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' ELSE CAST(x AS VARCHAR) END), ' ') ELSE CAST(json_extract(record, '$."Budget"') AS VARCHAR) END AS value FROM firsts
), flagged AS (
  SELECT field, regexp_matches(value, '(?i)\$\d+\.?\d*[\s\x{00A0}\x{2007}\x{202F}]*[mb]illion') AS a, regexp_matches(value, '(?i)\$\d{1,3}(?:,\d{3})+') AS b
  FROM vals WHERE value IS NOT NULL
)
SELECT field, pattern, CAST(matches AS BIGINT) AS matches, CAST(total AS BIGINT) AS total FROM (
  SELECT field, 'form_one' AS pattern, count(*) FILTER (WHERE a) AS matches, count(*) AS total FROM flagged GROUP BY field
  UNION ALL
  SELECT field, 'form_two', count(*) FILTER (WHERE b), count(*) FROM flagged GROUP BY field
  UNION ALL
  SELECT field, 'neither', count(*) FILTER (WHERE NOT a AND NOT b), count(*) FROM flagged GROUP BY field
)
