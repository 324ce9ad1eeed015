WITH @green_records
SELECT count(*) FILTER (WHERE decodable) AS total,
       count(*) FILTER (WHERE decodable AND (
         CASE WHEN json_type(v, '$.trip_distance') = 'BOOLEAN'
                   THEN CASE WHEN v->>'$.trip_distance' = 'true' THEN 1.0 ELSE 0.0 END
              WHEN json_type(v, '$.trip_distance') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE')
                   THEN coalesce(TRY_CAST(v->>'$.trip_distance' AS DOUBLE), 0.0)
              ELSE 0.0 END) > 5.0) AS matched,
       count(*) FILTER (WHERE NOT decodable) AS undecodable
FROM green_records
