"""Batch jobs that write to a ``Lake``: ingest, layer rebuilds, backfill and recovery.

Each job stages what it decided (a written table read back) before it acts,
so the decision is not recomputed against tables the job has since changed
and a lost executor recomputes from files, not from a long lineage.  Writes
are keyed by a batch label: running a job again with the same label replaces
its own output instead of adding a second copy.
"""
