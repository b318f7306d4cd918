WITH flat AS (
  SELECT 'xes' AS source, case_id,
         lower(regexp_replace(list_filter(ev.strings, lambda a: a.key = 'concept:name')[1].value, '^[ \t]+|[ \t]+$', '', 'g')) AS activity,
         TRY_CAST(list_filter(ev.dates, lambda a: a.key = 'time:timestamp')[1].value AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS "timestamp",
         coalesce(list_filter(ev.strings, lambda a: a.key = 'org:resource')[1].value, 'unknown') AS resource,
         list_filter(ev.strings, lambda a: a.key = 'lifecycle:transition')[1].value AS lifecycle,
         trace_no, CAST(pos - 1 AS INTEGER) AS event_pos
  FROM (
    SELECT trace_no, list_filter(trace_attrs, lambda a: a.key = 'concept:name')[1].value AS case_id,
           unnest(events) AS ev, generate_subscripts(events, 1) AS pos
    FROM xes_traces
  )
),
kept AS (
  SELECT * FROM flat
  WHERE case_id IS NOT NULL AND activity IS NOT NULL AND "timestamp" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source, case_id, activity, "timestamp" ORDER BY trace_no, event_pos) = 1
)
SELECT source, case_id, activity, "timestamp", resource, lifecycle, trace_no, event_pos,
       (round_even(CAST((CAST(epoch_us("timestamp") - epoch_us(lag("timestamp") OVER (PARTITION BY source, case_id ORDER BY "timestamp", trace_no, event_pos)) AS DOUBLE) / 60000000.0) AS DOUBLE) * 100.0, 0) / 100.0) AS wait_time_mins,
       (round_even(CAST((CAST(epoch_us(max("timestamp") OVER (PARTITION BY source, case_id)) - epoch_us(min("timestamp") OVER (PARTITION BY source, case_id)) AS DOUBLE) / 60000000.0) AS DOUBLE) * 100.0, 0) / 100.0) AS cycle_time_mins
FROM kept
