WITH clean AS (
  SELECT source, case_id, activity, event_time, seq, resource, priority, category
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY source, case_id, activity, event_time
      ORDER BY seq, resource NULLS FIRST, priority NULLS FIRST, category NULLS FIRST) AS dup
    FROM (
      SELECT source, case_id, lower(regexp_replace(activity, '^[ \t]+|[ \t]+$', '', 'g')) AS activity, event_time AT TIME ZONE 'UTC' AS event_time,
             event_id AS seq, resource,
             regexp_replace(priority, '^[ \t]+|[ \t]+$', '', 'g') AS priority, regexp_replace(category, '^[ \t]+|[ \t]+$', '', 'g') AS category
      FROM log_events
      WHERE case_id IS NOT NULL AND activity IS NOT NULL AND event_time IS NOT NULL
    )
  )
  WHERE dup = 1
),
hm AS (
  SELECT CAST((floor(epoch_us(event_time) / 86400000000) + 3) % 7 AS INTEGER) AS day,
         CAST(floor(epoch_us(event_time) / 3600000000) % 24 AS INTEGER) AS hour FROM clean
)
SELECT day, count(*) FILTER (WHERE hour = 0) AS h0, count(*) FILTER (WHERE hour = 1) AS h1, count(*) FILTER (WHERE hour = 2) AS h2, count(*) FILTER (WHERE hour = 3) AS h3, count(*) FILTER (WHERE hour = 4) AS h4, count(*) FILTER (WHERE hour = 5) AS h5, count(*) FILTER (WHERE hour = 6) AS h6, count(*) FILTER (WHERE hour = 7) AS h7, count(*) FILTER (WHERE hour = 8) AS h8, count(*) FILTER (WHERE hour = 9) AS h9, count(*) FILTER (WHERE hour = 10) AS h10, count(*) FILTER (WHERE hour = 11) AS h11, count(*) FILTER (WHERE hour = 12) AS h12, count(*) FILTER (WHERE hour = 13) AS h13, count(*) FILTER (WHERE hour = 14) AS h14, count(*) FILTER (WHERE hour = 15) AS h15, count(*) FILTER (WHERE hour = 16) AS h16, count(*) FILTER (WHERE hour = 17) AS h17, count(*) FILTER (WHERE hour = 18) AS h18, count(*) FILTER (WHERE hour = 19) AS h19, count(*) FILTER (WHERE hour = 20) AS h20, count(*) FILTER (WHERE hour = 21) AS h21, count(*) FILTER (WHERE hour = 22) AS h22, count(*) FILTER (WHERE hour = 23) AS h23 FROM hm GROUP BY day
