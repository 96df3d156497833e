-- Trips whose origin and destination sensors differ.
SELECT * FROM ({build_trips}) WHERE origin_sensor <> dest_sensor
