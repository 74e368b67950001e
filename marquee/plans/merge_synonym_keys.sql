SELECT rec_pos,
  CASE WHEN list_contains(json_keys(record), 'Written by') THEN CASE json_type(record, '$."Written by"') WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN list_transform(CAST(json_extract(record, '$."Written by"') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' WHEN json_type(x) = 'NULL' THEN NULL ELSE CAST(x AS VARCHAR) END) WHEN 'VARCHAR' THEN [record ->> '$."Written by"'] ELSE [CAST(json_extract(record, '$."Written by"') AS VARCHAR)] END
         WHEN list_contains(json_keys(record), 'Story by') THEN CASE json_type(record, '$."Story by"') WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN list_transform(CAST(json_extract(record, '$."Story by"') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' WHEN json_type(x) = 'NULL' THEN NULL ELSE CAST(x AS VARCHAR) END) WHEN 'VARCHAR' THEN [record ->> '$."Story by"'] ELSE [CAST(json_extract(record, '$."Story by"') AS VARCHAR)] END
         WHEN list_contains(json_keys(record), 'Screenplay by') THEN CASE json_type(record, '$."Screenplay by"') WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN list_transform(CAST(json_extract(record, '$."Screenplay by"') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' WHEN json_type(x) = 'NULL' THEN NULL ELSE CAST(x AS VARCHAR) END) WHEN 'VARCHAR' THEN [record ->> '$."Screenplay by"'] ELSE [CAST(json_extract(record, '$."Screenplay by"') AS VARCHAR)] END
         WHEN list_contains(json_keys(record), 'Screen story by') THEN CASE json_type(record, '$."Screen story by"') WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN list_transform(CAST(json_extract(record, '$."Screen story by"') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' WHEN json_type(x) = 'NULL' THEN NULL ELSE CAST(x AS VARCHAR) END) WHEN 'VARCHAR' THEN [record ->> '$."Screen story by"'] ELSE [CAST(json_extract(record, '$."Screen story by"') AS VARCHAR)] END
         WHEN list_contains(json_keys(record), 'Adaptation by') THEN CASE json_type(record, '$."Adaptation by"') WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN list_transform(CAST(json_extract(record, '$."Adaptation by"') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' WHEN json_type(x) = 'NULL' THEN NULL ELSE CAST(x AS VARCHAR) END) WHEN 'VARCHAR' THEN [record ->> '$."Adaptation by"'] ELSE [CAST(json_extract(record, '$."Adaptation by"') AS VARCHAR)] END
         WHEN list_contains(json_keys(record), 'Writer(s)') THEN CASE json_type(record, '$."Writer(s)"') WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN list_transform(CAST(json_extract(record, '$."Writer(s)"') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' WHEN json_type(x) = 'NULL' THEN NULL ELSE CAST(x AS VARCHAR) END) WHEN 'VARCHAR' THEN [record ->> '$."Writer(s)"'] ELSE [CAST(json_extract(record, '$."Writer(s)"') AS VARCHAR)] END
    END AS writers,
  CASE WHEN list_contains(json_keys(record), 'Released') THEN CASE json_type(record, '$."Released"') WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN list_transform(CAST(json_extract(record, '$."Released"') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' WHEN json_type(x) = 'NULL' THEN NULL ELSE CAST(x AS VARCHAR) END) WHEN 'VARCHAR' THEN [record ->> '$."Released"'] ELSE [CAST(json_extract(record, '$."Released"') AS VARCHAR)] END
         WHEN list_contains(json_keys(record), 'Release Date') THEN CASE json_type(record, '$."Release Date"') WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN list_transform(CAST(json_extract(record, '$."Release Date"') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' WHEN json_type(x) = 'NULL' THEN NULL ELSE CAST(x AS VARCHAR) END) WHEN 'VARCHAR' THEN [record ->> '$."Release Date"'] ELSE [CAST(json_extract(record, '$."Release Date"') AS VARCHAR)] END
         WHEN list_contains(json_keys(record), 'Original release') THEN CASE json_type(record, '$."Original release"') WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN list_transform(CAST(json_extract(record, '$."Original release"') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' WHEN json_type(x) = 'NULL' THEN NULL ELSE CAST(x AS VARCHAR) END) WHEN 'VARCHAR' THEN [record ->> '$."Original release"'] ELSE [CAST(json_extract(record, '$."Original release"') AS VARCHAR)] END
         WHEN list_contains(json_keys(record), 'Release date') THEN CASE json_type(record, '$."Release date"') WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN list_transform(CAST(json_extract(record, '$."Release date"') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' WHEN json_type(x) = 'NULL' THEN NULL ELSE CAST(x AS VARCHAR) END) WHEN 'VARCHAR' THEN [record ->> '$."Release date"'] ELSE [CAST(json_extract(record, '$."Release date"') AS VARCHAR)] END
    END AS release_date,
  CASE WHEN list_contains(json_keys(record), 'Theme music composer') THEN CASE json_type(record, '$."Theme music composer"') WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN list_transform(CAST(json_extract(record, '$."Theme music composer"') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' WHEN json_type(x) = 'NULL' THEN NULL ELSE CAST(x AS VARCHAR) END) WHEN 'VARCHAR' THEN [record ->> '$."Theme music composer"'] ELSE [CAST(json_extract(record, '$."Theme music composer"') AS VARCHAR)] END
         WHEN list_contains(json_keys(record), 'Music by') THEN CASE json_type(record, '$."Music by"') WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN list_transform(CAST(json_extract(record, '$."Music by"') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' WHEN json_type(x) = 'NULL' THEN NULL ELSE CAST(x AS VARCHAR) END) WHEN 'VARCHAR' THEN [record ->> '$."Music by"'] ELSE [CAST(json_extract(record, '$."Music by"') AS VARCHAR)] END
         WHEN list_contains(json_keys(record), 'Composer(s)') THEN CASE json_type(record, '$."Composer(s)"') WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN list_transform(CAST(json_extract(record, '$."Composer(s)"') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' WHEN json_type(x) = 'NULL' THEN NULL ELSE CAST(x AS VARCHAR) END) WHEN 'VARCHAR' THEN [record ->> '$."Composer(s)"'] ELSE [CAST(json_extract(record, '$."Composer(s)"') AS VARCHAR)] END
    END AS composers,
  CASE WHEN list_contains(json_keys(record), 'Producer') THEN CASE json_type(record, '$."Producer"') WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN list_transform(CAST(json_extract(record, '$."Producer"') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' WHEN json_type(x) = 'NULL' THEN NULL ELSE CAST(x AS VARCHAR) END) WHEN 'VARCHAR' THEN [record ->> '$."Producer"'] ELSE [CAST(json_extract(record, '$."Producer"') AS VARCHAR)] END
         WHEN list_contains(json_keys(record), 'Produced by') THEN CASE json_type(record, '$."Produced by"') WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN list_transform(CAST(json_extract(record, '$."Produced by"') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' WHEN json_type(x) = 'NULL' THEN NULL ELSE CAST(x AS VARCHAR) END) WHEN 'VARCHAR' THEN [record ->> '$."Produced by"'] ELSE [CAST(json_extract(record, '$."Produced by"') AS VARCHAR)] END
         WHEN list_contains(json_keys(record), 'Producer(s)') THEN CASE json_type(record, '$."Producer(s)"') WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN list_transform(CAST(json_extract(record, '$."Producer(s)"') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' WHEN json_type(x) = 'NULL' THEN NULL ELSE CAST(x AS VARCHAR) END) WHEN 'VARCHAR' THEN [record ->> '$."Producer(s)"'] ELSE [CAST(json_extract(record, '$."Producer(s)"') AS VARCHAR)] END
    END AS producers,
  CASE WHEN list_contains(json_keys(record), 'Productioncompany ') THEN CASE json_type(record, '$."Productioncompany "') WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN list_transform(CAST(json_extract(record, '$."Productioncompany "') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' WHEN json_type(x) = 'NULL' THEN NULL ELSE CAST(x AS VARCHAR) END) WHEN 'VARCHAR' THEN [record ->> '$."Productioncompany "'] ELSE [CAST(json_extract(record, '$."Productioncompany "') AS VARCHAR)] END
         WHEN list_contains(json_keys(record), 'Productioncompanies ') THEN CASE json_type(record, '$."Productioncompanies "') WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN list_transform(CAST(json_extract(record, '$."Productioncompanies "') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' WHEN json_type(x) = 'NULL' THEN NULL ELSE CAST(x AS VARCHAR) END) WHEN 'VARCHAR' THEN [record ->> '$."Productioncompanies "'] ELSE [CAST(json_extract(record, '$."Productioncompanies "') AS VARCHAR)] END
         WHEN list_contains(json_keys(record), 'Production company(s)') THEN CASE json_type(record, '$."Production company(s)"') WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN list_transform(CAST(json_extract(record, '$."Production company(s)"') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' WHEN json_type(x) = 'NULL' THEN NULL ELSE CAST(x AS VARCHAR) END) WHEN 'VARCHAR' THEN [record ->> '$."Production company(s)"'] ELSE [CAST(json_extract(record, '$."Production company(s)"') AS VARCHAR)] END
    END AS production_companies,
  CASE WHEN list_contains(json_keys(record), 'Country of origin') THEN CASE json_type(record, '$."Country of origin"') WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN list_transform(CAST(json_extract(record, '$."Country of origin"') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' WHEN json_type(x) = 'NULL' THEN NULL ELSE CAST(x AS VARCHAR) END) WHEN 'VARCHAR' THEN [record ->> '$."Country of origin"'] ELSE [CAST(json_extract(record, '$."Country of origin"') AS VARCHAR)] END
         WHEN list_contains(json_keys(record), 'Country') THEN CASE json_type(record, '$."Country"') WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN list_transform(CAST(json_extract(record, '$."Country"') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' WHEN json_type(x) = 'NULL' THEN NULL ELSE CAST(x AS VARCHAR) END) WHEN 'VARCHAR' THEN [record ->> '$."Country"'] ELSE [CAST(json_extract(record, '$."Country"') AS VARCHAR)] END
    END AS country,
  CASE WHEN list_contains(json_keys(record), 'Directed by') THEN CASE json_type(record, '$."Directed by"') WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN list_transform(CAST(json_extract(record, '$."Directed by"') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' WHEN json_type(x) = 'NULL' THEN NULL ELSE CAST(x AS VARCHAR) END) WHEN 'VARCHAR' THEN [record ->> '$."Directed by"'] ELSE [CAST(json_extract(record, '$."Directed by"') AS VARCHAR)] END
         WHEN list_contains(json_keys(record), 'Director') THEN CASE json_type(record, '$."Director"') WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN list_transform(CAST(json_extract(record, '$."Director"') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' WHEN json_type(x) = 'NULL' THEN NULL ELSE CAST(x AS VARCHAR) END) WHEN 'VARCHAR' THEN [record ->> '$."Director"'] ELSE [CAST(json_extract(record, '$."Director"') AS VARCHAR)] END
    END AS director,
  CASE WHEN list_contains(json_keys(record), 'Distributed by') THEN CASE json_type(record, '$."Distributed by"') WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN list_transform(CAST(json_extract(record, '$."Distributed by"') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' WHEN json_type(x) = 'NULL' THEN NULL ELSE CAST(x AS VARCHAR) END) WHEN 'VARCHAR' THEN [record ->> '$."Distributed by"'] ELSE [CAST(json_extract(record, '$."Distributed by"') AS VARCHAR)] END
         WHEN list_contains(json_keys(record), 'Distributor') THEN CASE json_type(record, '$."Distributor"') WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN list_transform(CAST(json_extract(record, '$."Distributor"') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' WHEN json_type(x) = 'NULL' THEN NULL ELSE CAST(x AS VARCHAR) END) WHEN 'VARCHAR' THEN [record ->> '$."Distributor"'] ELSE [CAST(json_extract(record, '$."Distributor"') AS VARCHAR)] END
    END AS distributor,
  CASE WHEN list_contains(json_keys(record), 'Edited by') THEN CASE json_type(record, '$."Edited by"') WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN list_transform(CAST(json_extract(record, '$."Edited by"') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' WHEN json_type(x) = 'NULL' THEN NULL ELSE CAST(x AS VARCHAR) END) WHEN 'VARCHAR' THEN [record ->> '$."Edited by"'] ELSE [CAST(json_extract(record, '$."Edited by"') AS VARCHAR)] END
         WHEN list_contains(json_keys(record), 'Editor(s)') THEN CASE json_type(record, '$."Editor(s)"') WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN list_transform(CAST(json_extract(record, '$."Editor(s)"') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' WHEN json_type(x) = 'NULL' THEN NULL ELSE CAST(x AS VARCHAR) END) WHEN 'VARCHAR' THEN [record ->> '$."Editor(s)"'] ELSE [CAST(json_extract(record, '$."Editor(s)"') AS VARCHAR)] END
    END AS editors,
  CASE WHEN list_contains(json_keys(record), 'Length') THEN CASE json_type(record, '$."Length"') WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN list_transform(CAST(json_extract(record, '$."Length"') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' WHEN json_type(x) = 'NULL' THEN NULL ELSE CAST(x AS VARCHAR) END) WHEN 'VARCHAR' THEN [record ->> '$."Length"'] ELSE [CAST(json_extract(record, '$."Length"') AS VARCHAR)] END
         WHEN list_contains(json_keys(record), 'Running time') THEN CASE json_type(record, '$."Running time"') WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN list_transform(CAST(json_extract(record, '$."Running time"') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' WHEN json_type(x) = 'NULL' THEN NULL ELSE CAST(x AS VARCHAR) END) WHEN 'VARCHAR' THEN [record ->> '$."Running time"'] ELSE [CAST(json_extract(record, '$."Running time"') AS VARCHAR)] END
    END AS running_time
FROM film_infobox
