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
), texts AS (
  SELECT rec_pos, imdb_id,
         CASE WHEN json_type(record, '$."title"') = 'VARCHAR' THEN record ->> '$."title"' END AS title,
         CASE WHEN list_contains(json_keys(record), 'Length') THEN CASE json_type(record, '$."Length"') WHEN 'VARCHAR' THEN record ->> '$."Length"' WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN array_to_string(list_transform(CAST(json_extract(record, '$."Length"') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' ELSE CAST(x AS VARCHAR) END), ' ') ELSE CAST(json_extract(record, '$."Length"') AS VARCHAR) END WHEN list_contains(json_keys(record), 'Running time') THEN CASE json_type(record, '$."Running time"') WHEN 'VARCHAR' THEN record ->> '$."Running time"' WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN array_to_string(list_transform(CAST(json_extract(record, '$."Running time"') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' ELSE CAST(x AS VARCHAR) END), ' ') ELSE CAST(json_extract(record, '$."Running time"') AS VARCHAR) END END AS running_text,
         CASE WHEN list_contains(json_keys(record), 'Released') THEN CASE json_type(record, '$."Released"') WHEN 'VARCHAR' THEN record ->> '$."Released"' WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN array_to_string(list_transform(CAST(json_extract(record, '$."Released"') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' ELSE CAST(x AS VARCHAR) END), ' ') ELSE CAST(json_extract(record, '$."Released"') AS VARCHAR) END WHEN list_contains(json_keys(record), 'Release Date') THEN CASE json_type(record, '$."Release Date"') WHEN 'VARCHAR' THEN record ->> '$."Release Date"' WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN array_to_string(list_transform(CAST(json_extract(record, '$."Release Date"') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' ELSE CAST(x AS VARCHAR) END), ' ') ELSE CAST(json_extract(record, '$."Release Date"') AS VARCHAR) END WHEN list_contains(json_keys(record), 'Original release') THEN CASE json_type(record, '$."Original release"') WHEN 'VARCHAR' THEN record ->> '$."Original release"' WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN array_to_string(list_transform(CAST(json_extract(record, '$."Original release"') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' ELSE CAST(x AS VARCHAR) END), ' ') ELSE CAST(json_extract(record, '$."Original release"') AS VARCHAR) END WHEN list_contains(json_keys(record), 'Release date') THEN CASE json_type(record, '$."Release date"') WHEN 'VARCHAR' THEN record ->> '$."Release date"' WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN array_to_string(list_transform(CAST(json_extract(record, '$."Release date"') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' ELSE CAST(x AS VARCHAR) END), ' ') ELSE CAST(json_extract(record, '$."Release date"') AS VARCHAR) END END AS date_text
  FROM firsts
), parsed AS (
  SELECT rec_pos, imdb_id, title,
         CASE WHEN running_text IS NULL THEN NULL ELSE
           CASE WHEN coalesce(TRY_CAST(nullif(regexp_extract(running_text, '(\d+)[\s\x{00A0}\x{2007}\x{202F}]*ho?u?r?s?[\s\x{00A0}\x{2007}\x{202F}]*(\d*)|(\d+)[\s\x{00A0}\x{2007}\x{202F}]*m', 3), '') AS DOUBLE), 0) <> 0
                THEN TRY_CAST(regexp_extract(running_text, '(\d+)[\s\x{00A0}\x{2007}\x{202F}]*ho?u?r?s?[\s\x{00A0}\x{2007}\x{202F}]*(\d*)|(\d+)[\s\x{00A0}\x{2007}\x{202F}]*m', 3) AS DOUBLE)
                ELSE coalesce(TRY_CAST(nullif(regexp_extract(running_text, '(\d+)[\s\x{00A0}\x{2007}\x{202F}]*ho?u?r?s?[\s\x{00A0}\x{2007}\x{202F}]*(\d*)|(\d+)[\s\x{00A0}\x{2007}\x{202F}]*m', 1), '') AS DOUBLE), 0) * 60
                     + coalesce(TRY_CAST(nullif(regexp_extract(running_text, '(\d+)[\s\x{00A0}\x{2007}\x{202F}]*ho?u?r?s?[\s\x{00A0}\x{2007}\x{202F}]*(\d*)|(\d+)[\s\x{00A0}\x{2007}\x{202F}]*m', 2), '') AS DOUBLE), 0) END
         END AS running_time,
         nullif(regexp_extract(date_text, '(?:January|February|March|April|May|June|July|August|September|October|November|December)[\s\x{00A0}\x{2007}\x{202F}][123]\d,[\s\x{00A0}\x{2007}\x{202F}]\d{4}|\d{4}[^\n][01]\d[^\n][123]\d|(?:January|February|March|April|May|June|July|August|September|October|November|December)[\s\x{00A0}\x{2007}\x{202F}]\d{4}|\d{4}'), '') AS date_m
  FROM texts
), infobox AS (
  SELECT rec_pos, imdb_id, title, running_time,
         CAST(CASE
           WHEN regexp_full_match(date_m, '[A-Za-z]+.\d{2},.\d{4}')
             THEN try_strptime(regexp_replace(date_m, '[^A-Za-z0-9,]', ' ', 'g'), '%B %d, %Y')
           WHEN regexp_full_match(date_m, '\d{4}.\d{2}.\d{2}')
             THEN try_strptime(substr(date_m, 1, 4) || '-' || substr(date_m, 6, 2) || '-' || substr(date_m, 9, 2), '%Y-%m-%d')
           WHEN regexp_full_match(date_m, '[A-Za-z]+.\d{4}')
             THEN try_strptime(regexp_replace(date_m, '[^A-Za-z0-9]', ' ', 'g'), '%B %Y')
           WHEN regexp_full_match(date_m, '\d{4}') THEN try_strptime(date_m, '%Y')
         END AS DATE) AS release_date
  FROM parsed
), meta AS (
  SELECT imdb_id, title,
         CASE WHEN regexp_full_match(trim(runtime), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(runtime) AS DOUBLE) END AS runtime,
         CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) AS release_date
  FROM film_metadata WHERE adult = 'False'
), joined AS (
  SELECT i.imdb_id, i.rec_pos, i.title AS title_wiki, m.title AS title_kaggle, i.running_time, m.runtime,
         i.release_date AS release_date_wiki, m.release_date AS release_date_kaggle
  FROM infobox i JOIN meta m ON i.imdb_id IS NOT DISTINCT FROM m.imdb_id
)
SELECT CAST(year(release_date_wiki) AS INTEGER) AS year_wiki,
       CAST(year(release_date_kaggle) AS INTEGER) AS year_kaggle,
       CAST(count(*) AS BIGINT) AS rows
FROM joined
WHERE release_date_wiki IS NOT NULL AND release_date_kaggle IS NOT NULL
GROUP BY 1, 2
