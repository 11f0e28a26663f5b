WITH events AS (
  SELECT DISTINCT ON (id, ts) id, ts, ip, user_id, upper(trim(event_type)) AS kind FROM connection_log
), numbered AS (
  SELECT *, kind IN ('FALLIDA', 'BLOQUEADA') AS failed,
         count(*) FILTER (kind = 'EXITOSA') OVER (PARTITION BY ip ORDER BY ts, id) AS run FROM events
), runs AS (
  SELECT ip, run, count(*) AS length, min(ts) AS run_start, max(ts) AS run_end FROM numbered WHERE failed GROUP BY ip, run
), longest AS (
  SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY ip ORDER BY length DESC, run) = 1
)
SELECT ip, count(*), count(*) FILTER (failed), count(DISTINCT user_id) FILTER (failed),
       count(*) FILTER (failed AND user_id IS NULL), any_value(length), any_value(run_start), any_value(run_end)
FROM numbered JOIN longest USING (ip) GROUP BY ip
