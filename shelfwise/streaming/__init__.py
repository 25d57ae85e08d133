"""Structured Streaming versions of the ingestion and rating jobs.

Every stream writes through ``foreachBatch`` into folders named by batch id and
overwritten on replay, so a batch that reruns after a failure or restart rewrites the
same output instead of adding to it: together with the checkpointed source offsets
each input row is written exactly once. No state store is needed, so nothing grows
with the data in memory and no late row is ever dropped.
"""
