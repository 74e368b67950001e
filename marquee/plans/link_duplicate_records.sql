WITH RECURSIVE keyed AS (
  SELECT rec_pos,
         nullif(regexp_extract(CASE WHEN json_type(record, '$."imdb_link"') = 'VARCHAR'
                                    THEN record ->> '$."imdb_link"' END, 'tt[0-9]{7}'), '') AS imdb_id,
         CASE WHEN json_type(record, '$."url"') = 'VARCHAR' THEN record ->> '$."url"' END AS url
  FROM film_infobox
), keys AS (
  SELECT rec_pos, 'id:' || imdb_id AS k FROM keyed WHERE imdb_id IS NOT NULL
  UNION ALL
  SELECT rec_pos, 'url:' || url AS k FROM keyed WHERE url IS NOT NULL
), edges AS (
  SELECT DISTINCT a.rec_pos AS src, b.rec_pos AS dst FROM keys a JOIN keys b ON a.k = b.k
), reach(src, dst) AS (
  SELECT rec_pos, rec_pos FROM film_infobox
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src
)
SELECT src AS rec_pos, min(dst) AS group_id FROM reach GROUP BY src
