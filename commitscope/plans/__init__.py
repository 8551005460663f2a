"""Whole batch jobs: the metrics report (``report``), per-record histories and
keyed merges (``history``), jobs that write their outputs (``jobs``), one
function per query over a table folder (``batch``) and plain SQL statements of
the simplest queries (``sql``)."""
