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
  SELECT CASE WHEN list_contains(json_keys(record), 'Length') THEN CASE json_type(record, '$."Length"') WHEN 'VARCHAR' THEN record ->> '$."Length"' WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN array_to_string(list_transform(CAST(json_extract(record, '$."Length"') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' ELSE CAST(x AS VARCHAR) END), ' ') ELSE CAST(json_extract(record, '$."Length"') AS VARCHAR) END ELSE CASE json_type(record, '$."Running time"') WHEN 'VARCHAR' THEN record ->> '$."Running time"' WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN array_to_string(list_transform(CAST(json_extract(record, '$."Running time"') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' ELSE CAST(x AS VARCHAR) END), ' ') ELSE CAST(json_extract(record, '$."Running time"') AS VARCHAR) END END AS value FROM firsts
)
SELECT pattern, CAST(matches AS BIGINT) AS matches, CAST(total AS BIGINT) AS total FROM (
  SELECT 'minutes_only' AS pattern, count(*) FILTER (WHERE regexp_matches(value, '(?i)^\d*[\s\x{00A0}\x{2007}\x{202F}]*minutes$')) AS matches,
         count(*) AS total FROM vals WHERE value IS NOT NULL
  UNION ALL
  SELECT 'minutes_prefix', count(*) FILTER (WHERE regexp_matches(value, '(?i)^\d*[\s\x{00A0}\x{2007}\x{202F}]*m')), count(*)
  FROM vals WHERE value IS NOT NULL
  UNION ALL
  SELECT 'neither', count(*) FILTER (WHERE NOT regexp_matches(value, '(?i)^\d*[\s\x{00A0}\x{2007}\x{202F}]*m')), count(*)
  FROM vals WHERE value IS NOT NULL
)
