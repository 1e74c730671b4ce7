"""Structured Streaming jobs over arriving measurement rows, raw files and deliveries.

Every job keeps its progress in a checkpoint under its state folder.  Sinks
are either Spark's exactly-once file sink or a foreachBatch writer whose
every write is an overwrite of a version named by the batch id, so a batch
replayed after a restart rewrites the same version instead of adding to it.
"""
