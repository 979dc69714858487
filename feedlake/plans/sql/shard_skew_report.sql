SELECT stream_name, shard_id, count(*) AS records,
       count(*) / sum(count(*)) OVER (PARTITION BY stream_name) AS share,
       count(DISTINCT partition_key) AS keys
FROM stream_records GROUP BY stream_name, shard_id
