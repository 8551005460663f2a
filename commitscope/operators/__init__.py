"""DataFrame -> DataFrame building blocks: record decoding and quarantine
(``records``), request decoding and cutoffs (``accounts``), the request/history
join (``ingest``), the four metrics and estimates (``metrics``) and
per-record running values (``running``)."""
