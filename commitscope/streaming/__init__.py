"""Checkpointed Structured Streaming jobs: the four metrics with exactly-once
outputs (``metrics``), first-wins dedup, request decoding and ingest
(``records``), and the batch-keyed tables their handlers keep (``state``)."""
