SELECT j.key AS key,
       CASE j.type WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'list' WHEN 'NULL' THEN 'null'
                   WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS value_kind,
       CAST(count(*) AS BIGINT) AS records
FROM film_infobox f, json_each(f.record) j
GROUP BY 1, 2
