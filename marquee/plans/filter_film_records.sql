SELECT rec_pos, record
FROM film_infobox
WHERE (list_contains(json_keys(record), 'Director') OR list_contains(json_keys(record), 'Directed by'))
  AND list_contains(json_keys(record), 'imdb_link')
  AND NOT list_contains(json_keys(record), 'No. of episodes')
