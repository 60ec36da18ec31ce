SELECT turbine, bucket_start,
       max(avg_reading) FILTER (signal = 'wind_speed') AS wind_speed,
       max(avg_reading) FILTER (signal = 'power') AS power,
       max(avg_reading) FILTER (signal = 'pitch_a') AS pitch_a,
       max(avg_reading) FILTER (signal = 'pitch_b') AS pitch_b,
       max(avg_reading) FILTER (signal = 'pitch_c') AS pitch_c,
       max(avg_reading) FILTER (signal = 'wind_dir') AS wind_dir,
       max(avg_reading) FILTER (signal = 'rotor_speed') AS rotor_speed,
       max(avg_reading) FILTER (signal = 'vibration') AS vibration,
       max(avg_reading) FILTER (signal = 'nacelle_dir') AS nacelle_dir,
       count(*)::INT AS signal_count
FROM turbine_buckets
WHERE signal IN ('wind_speed', 'power', 'pitch_a', 'pitch_b', 'pitch_c', 'wind_dir', 'rotor_speed',
                 'vibration', 'nacelle_dir')
GROUP BY ALL
