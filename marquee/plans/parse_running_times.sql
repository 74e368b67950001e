WITH raw AS (
  SELECT rec_pos,
         CASE json_type(record, '$."Running time"')
              WHEN 'VARCHAR' THEN record ->> '$."Running time"'
              WHEN 'NULL' THEN NULL
              WHEN 'ARRAY' THEN array_to_string(list_transform(CAST(json_extract(record, '$."Running time"') AS JSON[]),
                   lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' ELSE CAST(x AS VARCHAR) END), ' ')
              ELSE CAST(json_extract(record, '$."Running time"') AS VARCHAR) END AS running_time_raw
  FROM film_infobox
  WHERE json_type(record, '$."Running time"') IS NOT NULL AND json_type(record, '$."Running time"') <> 'NULL'
), groups AS (
  SELECT rec_pos, running_time_raw,
         coalesce(TRY_CAST(nullif(regexp_extract(running_time_raw, '(\d+)[\s\x{00A0}\x{2007}\x{202F}]*ho?u?r?s?[\s\x{00A0}\x{2007}\x{202F}]*(\d*)|(\d+)[\s\x{00A0}\x{2007}\x{202F}]*m', 1), '') AS DOUBLE), 0) AS g1,
         coalesce(TRY_CAST(nullif(regexp_extract(running_time_raw, '(\d+)[\s\x{00A0}\x{2007}\x{202F}]*ho?u?r?s?[\s\x{00A0}\x{2007}\x{202F}]*(\d*)|(\d+)[\s\x{00A0}\x{2007}\x{202F}]*m', 2), '') AS DOUBLE), 0) AS g2,
         coalesce(TRY_CAST(nullif(regexp_extract(running_time_raw, '(\d+)[\s\x{00A0}\x{2007}\x{202F}]*ho?u?r?s?[\s\x{00A0}\x{2007}\x{202F}]*(\d*)|(\d+)[\s\x{00A0}\x{2007}\x{202F}]*m', 3), '') AS DOUBLE), 0) AS g3
  FROM raw
)
SELECT rec_pos, running_time_raw, CASE WHEN g3 <> 0 THEN g3 ELSE g1 * 60 + g2 END AS running_time
FROM groups
