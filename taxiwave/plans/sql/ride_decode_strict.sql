WITH @ride_records,
k AS (
  SELECT "partition", "offset",
         CASE WHEN decodable THEN list_distinct(json_keys(v)) END AS keys
  FROM ride_records
)
SELECT "partition", "offset",
       CASE WHEN keys IS NULL THEN 'not_json'
            WHEN NOT list_has_all(keys, ['PULocationID', 'DOLocationID', 'trip_distance', 'total_amount', 'tpep_pickup_datetime']) THEN 'missing_key'
            ELSE 'extra_key' END AS reason
FROM k
WHERE keys IS NULL
   OR NOT list_has_all(keys, ['PULocationID', 'DOLocationID', 'trip_distance', 'total_amount', 'tpep_pickup_datetime'])
   OR len(keys) <> 5
