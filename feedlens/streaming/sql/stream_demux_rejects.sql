SELECT sequenceNumber, partitionKey, shardId, approximateArrivalTimestamp,
       CASE WHEN partitionKey IS NULL OR partitionKey NOT IN ('df_pin', 'df_geo', 'df_user') THEN 'unknown_key'
            ELSE 'bad_payload' END AS reason
FROM (SELECT *, TRY(decode(data)) AS text FROM stream_records)
WHERE partitionKey IS NULL OR partitionKey NOT IN ('df_pin', 'df_geo', 'df_user')
   OR text IS NULL OR NOT (CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' ELSE false END)
