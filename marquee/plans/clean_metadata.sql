SELECT belongs_to_collection,
       CAST(budget AS BIGINT) AS budget,
       genres, homepage,
       CASE WHEN regexp_full_match(trim(id), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trunc(CAST(trim(id) AS DOUBLE)) AS BIGINT) END AS id,
       imdb_id, original_language, original_title, overview,
       CASE WHEN regexp_full_match(trim(popularity), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(popularity) AS DOUBLE) END AS popularity,
       poster_path, production_companies, production_countries,
       CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) AS release_date,
       CASE WHEN regexp_full_match(trim(revenue), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(revenue) AS DOUBLE) END AS revenue,
       CASE WHEN regexp_full_match(trim(runtime), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(runtime) AS DOUBLE) END AS runtime,
       spoken_languages, status, tagline, title,
       coalesce(video = 'True', false) AS video,
       CASE WHEN regexp_full_match(trim(vote_average), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(vote_average) AS DOUBLE) END AS vote_average,
       CASE WHEN regexp_full_match(trim(vote_count), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trunc(CAST(trim(vote_count) AS DOUBLE)) AS BIGINT) END AS vote_count
FROM film_metadata
WHERE adult = 'False'
