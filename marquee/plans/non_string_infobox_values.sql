SELECT f.rec_pos, j.key AS key,
       CASE j.type WHEN 'ARRAY' THEN 'list' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
                   ELSE 'number' END AS value_kind,
       CAST(j.value AS VARCHAR) AS value_json
FROM film_infobox f, json_each(f.record) j
WHERE j.type NOT IN ('VARCHAR', 'NULL')
