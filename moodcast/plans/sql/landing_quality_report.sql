-- Daily duplicates, superseded versions, late arrivals and undecodable payloads per landed table.
WITH e AS (
    SELECT coalesce(CAST(try_strptime(nullif(regexp_extract(file_path, '(\d{4}-\d{2}-\d{2})/[^/]+$', 1), ''), '%Y-%m-%d') AS DATE),
                    CAST(try_strptime(fetch_date, '%Y-%m-%d') AS DATE)) AS date,
           file_path, position, CAST(CAST(fetched_at AS TIMESTAMPTZ) AS DATE) AS fetched_day
    FROM chart_entries
), charts AS (
    SELECT 'chart_entries' AS dataset, date, count(*) AS rows,
           count(*) - count(DISTINCT (file_path, position)) AS duplicates, 0 AS superseded,
           count(*) FILTER (WHERE fetched_day > date) AS late, 0 AS bad
    FROM e GROUP BY date
), w AS (
    SELECT city, fetch_date, fetched_at, CAST(fetch_date AS DATE) AS date, CAST(fetched_at AS TIMESTAMPTZ) AS ts,
           max(CAST(fetched_at AS TIMESTAMPTZ)) OVER (PARTITION BY city, fetch_date) AS newest
    FROM weather_docs
), weather AS (
    SELECT 'weather_docs' AS dataset, date, count(*) AS rows,
           count(*) - count(DISTINCT (city, fetch_date, fetched_at)) AS duplicates,
           count(*) FILTER (WHERE ts < newest) AS superseded,
           count(*) FILTER (WHERE CAST(ts AS DATE) > date) AS late, 0 AS bad
    FROM w GROUP BY date
), bad AS (
    SELECT fetch_date AS date, count(*) AS n FROM ({{quarantine_payloads}}) GROUP BY fetch_date
), p AS (
    SELECT 'landed_payloads' AS dataset, fetch_date AS date, count(*) AS rows,
           count(*) - count(DISTINCT (source, entity, page, body)) AS duplicates, 0 AS superseded,
           count(*) FILTER (WHERE CAST(landed_at AS DATE) > fetch_date) AS late
    FROM landed_payloads GROUP BY fetch_date
)
SELECT dataset, date, CAST(rows AS BIGINT) AS rows, CAST(duplicates AS BIGINT) AS duplicates,
       CAST(superseded AS BIGINT) AS superseded, CAST(late AS BIGINT) AS late, CAST(bad AS BIGINT) AS bad
FROM (SELECT * FROM charts UNION ALL SELECT * FROM weather
      UNION ALL SELECT p.*, coalesce(bad.n, 0) AS bad FROM p LEFT JOIN bad ON p.date = bad.date)
