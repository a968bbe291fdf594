"""Structured Streaming versions of the admission, flattening and upsert jobs.

Each builder turns a streaming DataFrame into a running query with a checkpoint; results
land in Parquet folders that survive stops and restarts.  Stateful queries keep their
per-key state in Spark's state store inside the checkpoint and emit changed keys into a
:class:`~bundleflat.sources.keyed.Changelog`.
"""
