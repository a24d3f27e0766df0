"""City weather and air-quality collection and analysis on Apache Spark.

``atmoslake.jobs`` holds every job as a function of a session and a folder of
stored tables; ``python -m atmoslake list`` prints them.  The building blocks
live in ``sources`` (readers and collection), ``functions`` (column
expressions), ``operators`` (DataFrame to DataFrame steps), ``plans`` (jobs
that write), ``streaming`` (Structured Streaming jobs) and ``sinks`` (the
warehouse of Parquet tables and the JDBC writer).
"""
