-- Plain and listener-weighted valence per Last.fm chart.
WITH f AS (SELECT region, fetch_date, greatest(0.0, least(1.0, coalesce(valence, 0.0))) AS v,
                  coalesce(lastfm_listeners, 0) AS l
           FROM ({{chart_rows}}) WHERE source = 'lastfm')
SELECT region, fetch_date, avg(v) AS avg_valence,
       CASE WHEN sum(l) <> 0 THEN sum(v * l) / sum(l) END AS weighted_valence, CAST(sum(l) AS BIGINT) AS listeners
FROM f GROUP BY region, fetch_date
