SELECT id, adult, video,
       CASE WHEN coalesce(adult IN ('True', 'False'), false) = false
             AND coalesce(video IN ('True', 'False'), false) = false THEN 'both'
            WHEN coalesce(adult IN ('True', 'False'), false) = false THEN 'adult'
            ELSE 'video' END AS bad_column
FROM film_metadata
WHERE coalesce(adult IN ('True', 'False'), false) = false
   OR coalesce(video IN ('True', 'False'), false) = false
