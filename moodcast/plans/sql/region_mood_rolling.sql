-- Trailing seven-day mean of each region's daily Last.fm chart valence.
WITH d AS (SELECT region, fetch_date, avg(greatest(0.0, least(1.0, coalesce(valence, 0.0)))) AS avg_valence
           FROM ({{chart_rows}}) WHERE source = 'lastfm' GROUP BY region, fetch_date)
SELECT region, fetch_date, avg_valence,
       avg(avg_valence) OVER w AS rolling_valence, CAST(count(avg_valence) OVER w AS INTEGER) AS days_in_window
FROM d
WINDOW w AS (PARTITION BY region ORDER BY fetch_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
