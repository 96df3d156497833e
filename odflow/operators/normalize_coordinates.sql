-- Coordinate texts of readings with their values; a decimal comma reads as a point.
SELECT latitude, longitude,
    CASE WHEN regexp_full_match(latitude, '[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)') THEN TRY_CAST(replace(latitude, ',', '.') AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(longitude, '[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)') THEN TRY_CAST(replace(longitude, ',', '.') AS DOUBLE) END AS lon
FROM readings
