"""Structured Streaming jobs.

Each job takes a streaming DataFrame and a catalog and returns the running query. Its checkpoint is stored next to its
table, so a restarted job resumes where it stopped. No job uses a watermark, because late data must never be dropped.
The number of state partitions is fixed by ``spark.sql.shuffle.partitions`` when a job first starts.
"""
