WITH recs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", decode(value) AS value
  FROM ride_topic
),
bounds AS (
  SELECT min(epoch_us("timestamp")) + (max(epoch_us("timestamp")) - min(epoch_us("timestamp"))) // 2 AS t_us FROM recs
),
starts AS (
  SELECT topic, "partition", min("offset") AS start_offset FROM recs
  WHERE epoch_us("timestamp") >= (SELECT t_us FROM bounds) GROUP BY 1, 2
)
SELECT r."partition", r."offset", r."timestamp", r.value
FROM recs r JOIN starts s USING (topic, "partition") WHERE r."offset" >= s.start_offset
