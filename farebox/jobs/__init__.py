"""Runnable jobs: each takes a session and the folder holding the landed tables.

A job reads the tables it needs, runs its plan, performs the writes its
pipeline step owns (below a fresh folder under ``spark.checkpoint.dir``) and
returns the resulting DataFrame lazily or read back from what it wrote.
"""
