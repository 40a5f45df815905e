SELECT *, floor(1000 * n / sum(n) OVER () + 0.5) / 10 AS pct
FROM (SELECT race, gender, count(*) AS n FROM patients GROUP BY ALL)
