-- Trips by part of the day, by day type and by hour of start, one below the other.
SELECT 'daypart' AS view, band_label AS bucket, n_trips FROM ({trips_by_daypart})
UNION ALL SELECT 'day_type', day_type, n_trips FROM ({trips_by_day_type})
UNION ALL SELECT 'hour', strftime(hour_start, '%Y-%m-%d %H:00'), n_trips FROM ({trips_by_hour})
