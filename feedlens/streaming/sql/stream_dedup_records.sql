SELECT sequenceNumber, partitionKey, shardId, approximateArrivalTimestamp
FROM (SELECT *, row_number() OVER (PARTITION BY partitionKey, data
                                   ORDER BY approximateArrivalTimestamp, CAST(sequenceNumber AS HUGEINT)) AS k
      FROM stream_records)
WHERE k = 1
