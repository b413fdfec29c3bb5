"""Multi-step jobs that write tables: postings, loads, closes and packages.

Each job takes an ``output`` folder and can be rerun on it after an interruption. If none is given,
the job writes to a new folder under ``spark.checkpoint.dir``.
"""
