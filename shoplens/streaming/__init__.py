"""Structured Streaming jobs over the clickstream feed.

All jobs read the feed as a file stream with the declared schema, drop
repeated deliveries by id with bounded state (copies arrive together, so a
watermark on arrival time suffices), and commit every micro-batch
idempotently: output folders are keyed by the batch id, so replaying a batch
after a stop overwrites exactly what it wrote before. Checkpoints live in
the job's folder under the shared checkpoint directory.
"""
