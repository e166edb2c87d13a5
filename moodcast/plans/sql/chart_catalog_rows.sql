-- The static catalog, one row per country and position.
SELECT country, CAST(i - 1 AS INTEGER) AS position, 'chart_' || country || '_' || lpad(CAST(i - 1 AS VARCHAR), 4, '0') AS track_id,
       songs[i][1] AS title, songs[i][2] AS artist
FROM chart_catalog, range(1, len(songs) + 1) AS t(i)
