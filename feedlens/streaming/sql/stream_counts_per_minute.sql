SELECT time_bucket(INTERVAL 1 MINUTE, approximateArrivalTimestamp) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, approximateArrivalTimestamp) + INTERVAL 1 MINUTE AS window_end,
       partitionKey, count(*) AS records
FROM stream_records
GROUP BY ALL
