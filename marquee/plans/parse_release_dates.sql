WITH raw AS (
  SELECT rec_pos,
         CASE json_type(record, '$."Release date"')
              WHEN 'VARCHAR' THEN record ->> '$."Release date"'
              WHEN 'NULL' THEN NULL
              WHEN 'ARRAY' THEN array_to_string(list_transform(CAST(json_extract(record, '$."Release date"') AS JSON[]),
                   lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' ELSE CAST(x AS VARCHAR) END), ' ')
              ELSE CAST(json_extract(record, '$."Release date"') AS VARCHAR) END AS release_date_raw
  FROM film_infobox
  WHERE json_type(record, '$."Release date"') IS NOT NULL AND json_type(record, '$."Release date"') <> 'NULL'
), found AS (
  SELECT rec_pos, release_date_raw,
         nullif(regexp_extract(release_date_raw,
           '(?:January|February|March|April|May|June|July|August|September|October|November|December)[\s\x{00A0}\x{2007}\x{202F}][123]\d,[\s\x{00A0}\x{2007}\x{202F}]\d{4}'
           || '|\d{4}[^\n][01]\d[^\n][123]\d'
           || '|(?:January|February|March|April|May|June|July|August|September|October|November|December)[\s\x{00A0}\x{2007}\x{202F}]\d{4}'
           || '|\d{4}'), '') AS m
  FROM raw
)
SELECT rec_pos, release_date_raw,
       CAST(CASE
         WHEN regexp_full_match(m, '[A-Za-z]+.\d{2},.\d{4}')
           THEN try_strptime(regexp_replace(m, '[^A-Za-z0-9,]', ' ', 'g'), '%B %d, %Y')
         WHEN regexp_full_match(m, '\d{4}.\d{2}.\d{2}')
           THEN try_strptime(substr(m, 1, 4) || '-' || substr(m, 6, 2) || '-' || substr(m, 9, 2), '%Y-%m-%d')
         WHEN regexp_full_match(m, '[A-Za-z]+.\d{4}')
           THEN try_strptime(regexp_replace(m, '[^A-Za-z0-9]', ' ', 'g'), '%B %Y')
         WHEN regexp_full_match(m, '\d{4}')
           THEN try_strptime(m, '%Y')
       END AS DATE) AS release_date
FROM found
