WITH payloads AS (
  SELECT DISTINCT ON (topic, "partition", "offset") *
  FROM (SELECT topic, "partition", "offset", "timestamp", decode(value) AS v, 'ride' AS kind FROM ride_topic
        UNION ALL SELECT topic, "partition", "offset", "timestamp", decode(value), 'ride' FROM ride_live_topic
        UNION ALL SELECT topic, "partition", "offset", "timestamp", decode(value), 'green' FROM green_topic)
),
objects AS (
  SELECT * EXCLUDE (v), CASE WHEN json_valid(v) THEN v END AS v
  FROM payloads WHERE json_type(CASE WHEN json_valid(v) THEN v END) = 'OBJECT'
),
fields AS (
  SELECT topic, "partition", "offset", "timestamp", f.key AS field, arg_max(f."type", f.id) AS t, arg_max(CAST(f.value AS VARCHAR), f.id) AS value
  FROM objects, json_each(v) f GROUP BY ALL
),
declared(kind, field) AS (
  VALUES ('ride', 'PULocationID'), ('ride', 'DOLocationID'), ('ride', 'trip_distance'), ('ride', 'total_amount'),
         ('ride', 'tpep_pickup_datetime'), ('green', 'lpep_pickup_datetime'), ('green', 'lpep_dropoff_datetime'),
         ('green', 'PULocationID'), ('green', 'DOLocationID'), ('green', 'passenger_count'), ('green', 'trip_distance'),
         ('green', 'tip_amount'), ('green', 'total_amount')
),
types AS (
  SELECT topic, "timestamp", field,
         CASE t WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'array'
                WHEN 'OBJECT' THEN 'object' ELSE CASE WHEN regexp_full_match(value, '-?[0-9]+') THEN 'integer' ELSE 'decimal' END
         END AS json_type
  FROM fields
  UNION ALL
  SELECT topic, "timestamp", field, 'missing' FROM objects JOIN declared USING (kind)
  WHERE NOT EXISTS (SELECT 1 FROM fields f WHERE f.topic = objects.topic AND f."partition" = objects."partition"
                      AND f."offset" = objects."offset" AND f.field = declared.field)
)
SELECT topic, field, json_type, count(*) AS records, min("timestamp") AS first_at, max("timestamp") AS last_at
FROM types GROUP BY ALL
