SELECT id, video AS video_raw, coalesce(video = 'True', false) AS video
FROM film_metadata
