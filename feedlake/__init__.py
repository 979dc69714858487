"""feedlake: ingest and clean social-post activity data with Spark.

Posts ("pins"), their geolocations and their posters move from relational
source tables through JSON topic messages and keyed streams into a file
archive, and from there into typed, clean tables. Every step is a Spark
DataFrame or Structured Streaming job:

* ``functions``  column expressions (follower counts, ISO times, names, codecs)
* ``sources``    readers for source tables and the topic archive
* ``operators``  DataFrame -> DataFrame transforms (cleaning, messages, sampling,
                 de-duplication, decoding, data-quality reports)
* ``plans``      complete jobs and reports over a folder of tables
* ``streaming``  incremental and streaming versions of the jobs
* ``sinks``      archive writer and HTTP senders that run on executors
"""

__version__ = "0.1.0"
