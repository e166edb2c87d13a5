-- Weekly (Monday) mean features per region and the change from the previous calendar week.
WITH w AS (SELECT region, CAST(date_trunc('week', fetch_date) AS DATE) AS week_start,
                  avg(greatest(0.0, least(1.0, coalesce(valence, 0.0)))) AS mean_valence,
                  avg(greatest(0.0, least(1.0, coalesce(energy, 0.0)))) AS mean_energy, avg(tempo) AS mean_tempo
           FROM ({{chart_rows}}) WHERE source = 'lastfm' GROUP BY 1, 2)
SELECT a.region, a.week_start, a.mean_valence, a.mean_energy, a.mean_tempo,
       a.mean_valence - b.mean_valence AS delta_valence
FROM w a LEFT JOIN w b ON a.region = b.region AND b.week_start = a.week_start - 7
