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
pairs AS (
  SELECT source, case_id,
         lag(activity) OVER (PARTITION BY source, case_id ORDER BY event_time, seq) AS from_activity,
         activity AS to_activity,
         (round_even(CAST((CAST(epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY source, case_id ORDER BY event_time, seq)) AS DOUBLE) / 60000000.0) AS DOUBLE) * 100.0, 0) / 100.0) AS gap_mins
  FROM clean
),
dfg AS (
  SELECT from_activity, to_activity, count(*) AS count FROM pairs WHERE from_activity IS NOT NULL
  GROUP BY from_activity, to_activity
), bounds AS (
  SELECT kind, activity FROM (
    SELECT 'start' AS kind, arg_min(activity, (event_time, seq)) AS activity FROM clean GROUP BY source, case_id
    UNION ALL
    SELECT 'end' AS kind, arg_max(activity, (event_time, seq)) AS activity FROM clean GROUP BY source, case_id
  ) GROUP BY ALL
),
nodes AS (
  SELECT DISTINCT activity FROM (
    SELECT from_activity AS activity FROM dfg WHERE count >= 100 UNION ALL SELECT to_activity FROM dfg WHERE count >= 100)
)
SELECT n.activity, CAST(row_number() OVER (ORDER BY n.activity COLLATE "C") - 1 AS INTEGER) AS node_index,
       CASE WHEN EXISTS (SELECT 1 FROM bounds b WHERE b.activity = n.activity AND kind = 'start') THEN 'start'
            WHEN EXISTS (SELECT 1 FROM bounds b WHERE b.activity = n.activity AND kind = 'end') THEN 'end'
            ELSE 'inner' END AS role
FROM nodes n
