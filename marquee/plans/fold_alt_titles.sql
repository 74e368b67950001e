WITH kv AS (
  SELECT f.rec_pos, j.key, j.rowid AS pos,
         CASE j.type WHEN 'NULL' THEN NULL
              WHEN 'ARRAY' THEN list_transform(CAST(j.value AS JSON[]),
                   lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' WHEN json_type(x) = 'NULL' THEN NULL
                                  ELSE CAST(x AS VARCHAR) END)
              WHEN 'VARCHAR' THEN [j.value ->> '$']
              ELSE [CAST(j.value AS VARCHAR)] END AS items
  FROM film_infobox f, json_each(f.record) j
)
SELECT i.rec_pos,
       (SELECT CASE WHEN count(*) > 0 THEN map_from_entries(list({'key': key, 'value': items} ORDER BY pos)) END
        FROM kv WHERE kv.rec_pos = i.rec_pos AND kv.key IN ('Also known as', 'Arabic', 'Cantonese', 'Chinese', 'French', 'Hangul', 'Hebrew', 'Hepburn', 'Japanese', 'Literally', 'Mandarin', 'McCune-Reischauer', 'Original title', 'Polish', 'Revised Romanization', 'Romanized', 'Russian', 'Simplified', 'Traditional', 'Yiddish')) AS alt_titles,
       CAST((SELECT count(*) FROM kv WHERE kv.rec_pos = i.rec_pos AND kv.key NOT IN ('Also known as', 'Arabic', 'Cantonese', 'Chinese', 'French', 'Hangul', 'Hebrew', 'Hepburn', 'Japanese', 'Literally', 'Mandarin', 'McCune-Reischauer', 'Original title', 'Polish', 'Revised Romanization', 'Romanized', 'Russian', 'Simplified', 'Traditional', 'Yiddish')) AS INTEGER) AS other_keys
FROM film_infobox i
