-- Every city's Spotify chart per chart day, the global chart where its region has none.
WITH f AS (SELECT region, fetch_date, position, track_id,
                  greatest(0.0, least(1.0, coalesce(valence, 0.0))) AS valence,
                  greatest(0.0, least(1.0, coalesce(energy, 0.0))) AS energy
           FROM ({{chart_rows}}) WHERE source = 'spotify'),
days AS (SELECT DISTINCT region, fetch_date FROM f),
cd AS (SELECT c.city, c.region, d.fetch_date FROM city_places c CROSS JOIN (SELECT DISTINCT fetch_date FROM days) d),
pick AS (SELECT cd.*, CASE WHEN own.region IS NOT NULL THEN cd.region ELSE 'global' END AS chart_region
         FROM cd LEFT JOIN days own ON own.region = cd.region AND own.fetch_date = cd.fetch_date)
SELECT p.city, p.region, p.fetch_date, p.chart_region, f.position, f.track_id, f.valence, f.energy
FROM pick p JOIN f ON f.region = p.chart_region AND f.fetch_date = p.fetch_date
