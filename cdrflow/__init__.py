"""cdrflow: mediation and rating of telecom usage records on Spark.

Subpackages: functions (Column builders), operators (DataFrame steps),
sources (tables, store, messages, CSV), streaming (Structured Streaming jobs)
and plans (the jobs over a folder of tables).
"""

__version__ = "0.1.0"
