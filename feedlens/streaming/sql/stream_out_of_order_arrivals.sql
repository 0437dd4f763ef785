SELECT shardId, count(*) AS records,
       count(*) FILTER (WHERE approximateArrivalTimestamp < prev_max) AS out_of_order,
       min(approximateArrivalTimestamp) AS first_arrival, max(approximateArrivalTimestamp) AS last_arrival
FROM (SELECT *, max(approximateArrivalTimestamp) OVER (
                  PARTITION BY shardId ORDER BY CAST(sequenceNumber AS HUGEINT)
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
      FROM stream_records)
GROUP BY shardId
