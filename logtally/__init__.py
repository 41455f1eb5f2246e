"""logtally: daily rankings of web-server access logs on Apache Spark.

Read Common Log Format lines from tables, plain or gzipped files, or URLs;
split them into typed records while setting malformed lines aside; count
requests per day; and report each day's most requested (host, URL) pairs,
hosts or URLs -- exactly, approximately with a proven error bound, in batch
or as a stream.  Every step is a DataFrame-to-DataFrame function that Spark
plans and runs across the cluster.
"""

__version__ = "0.1.0"
