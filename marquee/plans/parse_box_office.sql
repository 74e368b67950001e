WITH raw AS (
  SELECT rec_pos, CASE json_type(record, '$."Box office"') WHEN 'VARCHAR' THEN record ->> '$."Box office"' WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN array_to_string(list_transform(CAST(json_extract(record, '$."Box office"') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' ELSE CAST(x AS VARCHAR) END), ' ') ELSE CAST(json_extract(record, '$."Box office"') AS VARCHAR) END AS box_office_raw
  FROM film_infobox
  WHERE json_type(record, '$."Box office"') IS NOT NULL AND json_type(record, '$."Box office"') <> 'NULL'
)
SELECT rec_pos, box_office_raw, list_filter(list_transform(regexp_extract_all(regexp_replace(box_office_raw, '\$[^
]*[-—–]([^a-z]|$)', '$\1', 'g'), '(?i)(\$[\s\x{00A0}\x{2007}\x{202F}]*\d+\.?\d*[\s\x{00A0}\x{2007}\x{202F}]*[mb]illi?on)|(\$[\s\x{00A0}\x{2007}\x{202F}]*\d{1,3}(?:[,.]\d{3})+)([\s\x{00A0}\x{2007}\x{202F}][mb]illion)?'), lambda m: CASE WHEN regexp_full_match(m, '(?i)\$[\s\x{00A0}\x{2007}\x{202F}]*\d+\.?\d*[\s\x{00A0}\x{2007}\x{202F}]*[mb]illi?on') THEN {'ok': true, 'v': CASE WHEN regexp_matches(m, '(?i)^\$[\s\x{00A0}\x{2007}\x{202F}]*\d+\.?\d*[\s\x{00A0}\x{2007}\x{202F}]*milli?on') THEN TRY_CAST(regexp_replace(m, '\$|[\s\x{00A0}\x{2007}\x{202F}]|[a-zA-Z]', '', 'g') AS DOUBLE) * 1000000.0 ELSE TRY_CAST(regexp_replace(m, '\$|[\s\x{00A0}\x{2007}\x{202F}]|[a-zA-Z]', '', 'g') AS DOUBLE) * 1000000000.0 END} WHEN NOT regexp_matches(m, '(?i)[\s\x{00A0}\x{2007}\x{202F}][mb]illion$') THEN {'ok': true, 'v': TRY_CAST(regexp_replace(m, '\$|,|[\s\x{00A0}\x{2007}\x{202F}]', '', 'g') AS DOUBLE)} WHEN regexp_full_match(regexp_extract(m, '(?i)^\$[\s\x{00A0}\x{2007}\x{202F}]*\d{1,3}(?:[,.]\d{3})+'), '(?i)\$[\s\x{00A0}\x{2007}\x{202F}]*\d{1,3}[,.]\d{3}') THEN {'ok': false, 'v': CAST(NULL AS DOUBLE)} ELSE {'ok': true, 'v': TRY_CAST(regexp_replace(left(regexp_extract(m, '(?i)^\$[\s\x{00A0}\x{2007}\x{202F}]*\d{1,3}(?:[,.]\d{3})+'), length(regexp_extract(m, '(?i)^\$[\s\x{00A0}\x{2007}\x{202F}]*\d{1,3}(?:[,.]\d{3})+')) - 4), '\$|,|[\s\x{00A0}\x{2007}\x{202F}]', '', 'g') AS DOUBLE)} END), lambda c: c.ok)[1].v AS box_office
FROM raw
