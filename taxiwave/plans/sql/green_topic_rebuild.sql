WITH records AS (SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp", value FROM green_topic),
placed AS (SELECT value, row_number() OVER (ORDER BY "timestamp", "partition", "offset") AS i FROM records),
messages AS (SELECT value, min(i) AS first, count(*) AS times_sent FROM placed GROUP BY value)
SELECT row_number() OVER (ORDER BY first) - 1 AS "offset", value, times_sent FROM messages
