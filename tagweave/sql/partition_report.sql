SELECT id, ts,
       CASE WHEN ts >= TIMESTAMP '2023-01-01' AND ts < TIMESTAMP '2025-01-01'
            THEN 'historial_actividad_' || strftime(ts, '%Y_%m') ELSE 'historial_actividad_default' END AS partition,
       CASE WHEN ts >= TIMESTAMP '2023-01-01' AND ts < TIMESTAMP '2025-01-01' THEN date_trunc('month', ts) END AS lower_bound,
       CASE WHEN ts >= TIMESTAMP '2023-01-01' AND ts < TIMESTAMP '2025-01-01'
            THEN date_trunc('month', ts) + INTERVAL 1 MONTH END AS upper_bound
FROM activity_log
