SELECT sequence_number, partition_key AS key,
       CAST(floor(CAST(('0x' || substr(md5(partition_key), 1, 8)) AS BIGINT) * 5 / 4294967296) AS INTEGER) AS "partition"
FROM stream_records
