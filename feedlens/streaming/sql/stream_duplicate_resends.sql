SELECT sequenceNumber, first_sequence,
       (epoch_us(approximateArrivalTimestamp) - epoch_us(first_arrival)) / 1e6 AS delay_seconds
FROM (SELECT *,
             first_value(sequenceNumber) OVER w AS first_sequence,
             first_value(approximateArrivalTimestamp) OVER w AS first_arrival
      FROM stream_records
      WINDOW w AS (PARTITION BY partitionKey, data
                   ORDER BY approximateArrivalTimestamp, CAST(sequenceNumber AS HUGEINT)))
WHERE sequenceNumber <> first_sequence
