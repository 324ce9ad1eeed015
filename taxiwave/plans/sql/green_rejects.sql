WITH @green_records,
payloads AS (SELECT DISTINCT topic, "partition", "offset", value FROM green_topic)
SELECT r.topic, r."partition", r."offset", p.value,
       CASE WHEN NOT r.decodable THEN 'undecodable' ELSE 'no_event_time' END AS reason
FROM green_records r JOIN payloads p USING (topic, "partition", "offset")
WHERE NOT r.decodable OR r.event_ts IS NULL
