SELECT rec_pos,
       CASE json_type(record, '$."url"') WHEN 'VARCHAR' THEN record ->> '$."url"' WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN array_to_string(list_transform(CAST(json_extract(record, '$."url"') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' ELSE CAST(x AS VARCHAR) END), ' ') ELSE CAST(json_extract(record, '$."url"') AS VARCHAR) END AS url,
       CASE json_type(record, '$."title"') WHEN 'VARCHAR' THEN record ->> '$."title"' WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN array_to_string(list_transform(CAST(json_extract(record, '$."title"') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' ELSE CAST(x AS VARCHAR) END), ' ') ELSE CAST(json_extract(record, '$."title"') AS VARCHAR) END AS title,
       CASE json_type(record, '$."imdb_link"') WHEN 'VARCHAR' THEN record ->> '$."imdb_link"' WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN array_to_string(list_transform(CAST(json_extract(record, '$."imdb_link"') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' ELSE CAST(x AS VARCHAR) END), ' ') ELSE CAST(json_extract(record, '$."imdb_link"') AS VARCHAR) END AS imdb_link,
       CASE json_type(record, '$."Box office"') WHEN 'VARCHAR' THEN record ->> '$."Box office"' WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN array_to_string(list_transform(CAST(json_extract(record, '$."Box office"') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' ELSE CAST(x AS VARCHAR) END), ' ') ELSE CAST(json_extract(record, '$."Box office"') AS VARCHAR) END AS box_office_raw,
       CASE json_type(record, '$."Budget"') WHEN 'VARCHAR' THEN record ->> '$."Budget"' WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN array_to_string(list_transform(CAST(json_extract(record, '$."Budget"') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' ELSE CAST(x AS VARCHAR) END), ' ') ELSE CAST(json_extract(record, '$."Budget"') AS VARCHAR) END AS budget_raw,
       CASE json_type(record, '$."Release date"') WHEN 'VARCHAR' THEN record ->> '$."Release date"' WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN array_to_string(list_transform(CAST(json_extract(record, '$."Release date"') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' ELSE CAST(x AS VARCHAR) END), ' ') ELSE CAST(json_extract(record, '$."Release date"') AS VARCHAR) END AS release_date_raw,
       CASE json_type(record, '$."Running time"') WHEN 'VARCHAR' THEN record ->> '$."Running time"' WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN array_to_string(list_transform(CAST(json_extract(record, '$."Running time"') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' ELSE CAST(x AS VARCHAR) END), ' ') ELSE CAST(json_extract(record, '$."Running time"') AS VARCHAR) END AS running_time_raw
FROM film_infobox
