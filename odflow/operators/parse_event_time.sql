-- Day-first time texts of readings with their wall-clock values.
SELECT traffic_time,
    CASE WHEN regexp_full_match(traffic_time, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
         THEN try_strptime(traffic_time, '%d/%m/%Y %H:%M:%S') END AS ts
FROM readings
