SELECT rec_pos, record
FROM film_infobox
ORDER BY rec_pos
LIMIT 5 OFFSET 3600
