SELECT count(*) AS failures FROM connection_log WHERE event_type = 'FALLIDA' AND year(ts) >= 2023
