"""headway: public-transit analytics on Apache Spark.

Ingests GTFS schedules and GTFS Realtime feeds, enriches every vehicle
report with its scheduled stop and route, measures delays, flags
anomalies and summarises service, with the same DataFrame operators for
batch tables and Structured Streaming.

Layout:
    functions/  column expressions (time parsing, geometry, text rules)
    sources/    readers and writers: tables, CSV catalogs, topics, feed archives
    operators/  DataFrame -> DataFrame building blocks
    plans/      named jobs over a folder of tables
    streaming/  continuous versions of the jobs
"""

__version__ = "0.1.0"
