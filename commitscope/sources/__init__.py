"""Readers and writers: fixed-schema table and log readers (``tables``) and
batch-idempotent writers of the commit log, metric logs and metrics folder
(``sinks``)."""
