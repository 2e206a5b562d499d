"""rowsift: Spark-native jobs for messy delimited records and station feeds.

The package turns raw text lines (birth-name files, mortality files,
weather-station files and air-quality files) into typed tables, answers
demographic and sensor questions over them with DataFrame plans, and runs
the sliding-window station streams with Structured Streaming.

Layout:
    functions/  column expressions: token parsing, number text, UTC time
    sources/    line tables, record ingest, text sinks
    operators/  reusable DataFrame operators (top-k, shares, upserts, scans)
    plans/      the named jobs, one function per job taking (spark, data_dir)
    streaming/  Structured Streaming jobs and their sinks
"""

__version__ = "0.1.0"
