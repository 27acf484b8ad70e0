"""Composed jobs.

``table_jobs`` holds read-only queries over a folder of tables; ``refresh``
and ``incremental`` hold the jobs that build and maintain the lake; each job
takes its input locations as arguments.
"""
