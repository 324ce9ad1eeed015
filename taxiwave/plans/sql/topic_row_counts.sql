WITH dumps AS (
  SELECT topic, "partition", "offset", value FROM ride_topic
  UNION ALL
  SELECT topic, "partition", "offset", value FROM green_topic
),
recs AS (
  SELECT topic, "partition", "offset", any_value(value) AS value, count(*) AS copies
  FROM dumps GROUP BY 1, 2, 3
)
SELECT topic, CAST(sum(copies) AS BIGINT) AS dump_rows, count(*) AS records,
       count(*) FILTER (WHERE coalesce(json_type(CASE WHEN json_valid(decode(value)) THEN decode(value) END) = 'OBJECT', false)) AS decodable,
       count(DISTINCT value) AS distinct_payloads
FROM recs GROUP BY 1
