"""laborlake: job-posting analytics on Spark.

The package gates landing batches of job postings on data quality, merges
them into a stored raw table by key, tags skills in free-text descriptions,
builds a star schema with median-imputed salaries, tests it, and answers
dashboard questions about skill demand, pay and geography.

Layout:
    functions/  column expressions (casts, keys, text rules, exact money math)
    operators/  DataFrame -> DataFrame operators
    sources/    reading and writing tables, landing files and reports
    plans/      named jobs over a folder of tables, composed from operators
    streaming/  Structured Streaming ingest of landing files
"""

__version__ = "0.1.0"
