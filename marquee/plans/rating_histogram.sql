WITH vals AS (
  SELECT rating AS x FROM film_ratings WHERE rating IS NOT NULL
), bounds AS (
  SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM vals
), edges AS (
  SELECT k, CASE WHEN k = 10 THEN hi ELSE lo + ((hi - lo) / 10) * k END AS e
  FROM bounds, range(0, 11) t(k)
), binned AS (
  SELECT 1 + (SELECT count(*) FROM edges WHERE k BETWEEN 1 AND 9 AND e <= v.x) AS bin FROM vals v
)
SELECT CAST(b.k AS INTEGER) AS bin, lo_e.e AS bin_low, hi_e.e AS bin_high,
       CAST(coalesce(c.rows, 0) AS BIGINT) AS rows
FROM range(1, 11) b(k)
JOIN edges lo_e ON lo_e.k = b.k - 1
JOIN edges hi_e ON hi_e.k = b.k
LEFT JOIN (SELECT bin, count(*) AS rows FROM binned GROUP BY bin) c ON c.bin = b.k
WHERE (SELECT count(*) FROM vals) > 0
