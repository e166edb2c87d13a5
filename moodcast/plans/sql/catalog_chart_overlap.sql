-- Share of each Last.fm chart's titles found in its region's catalog (trimmed, lower-cased).
WITH titles AS (
    SELECT DISTINCT country AS region, lower(regexp_replace(songs[i][1], '^\s+|\s+$', '', 'g')) AS k
    FROM chart_catalog, range(1, len(songs) + 1) AS t(i)
), charts AS (
    SELECT region, fetch_date, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS k
    FROM ({{chart_rows}}) WHERE source = 'lastfm' AND region IN (SELECT country FROM chart_catalog)
)
SELECT c.region, c.fetch_date, count(*) AS chart_rows, count(t.k) AS matched, count(t.k) / count(*) AS share
FROM charts c LEFT JOIN titles t ON c.region = t.region AND c.k = t.k
GROUP BY c.region, c.fetch_date
