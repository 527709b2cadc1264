"""Incremental jobs over the stream of match deliveries (Structured Streaming).

Every job keeps its state in a checkpoint folder and publishes its table through
a ``TableStore`` from ``foreachBatch``, one version per micro-batch. A batch
replayed after a failure rebuilds the same version from the version published
before it, so a restart neither loses nor double counts deliveries.
"""
