"""Complete jobs and reports over a folder of input tables.

Every public function here takes ``(spark, tables_dir)`` plus keyword
parameters and returns a DataFrame; jobs that write tables return a read of
what they wrote.

* ``posts``          clean post tables from the topic archive and reports over them
* ``source_tables``  cleaning, profiles, checks, offset lookups, samples and
                     message encoding over the relational source tables
* ``archive``        reads, inventories, schema inference, decoding and
                     quarantine over the topic archive
* ``delivery``       send receipts, keyed streams and bulk requests:
                     delivery counts, reconciliation, retries, latency, encoders
* ``refresh``        the daily refresh, its per-entity jobs and the merge by post id
* ``sql``            DuckDB statements of what the reports return, for tests
"""
