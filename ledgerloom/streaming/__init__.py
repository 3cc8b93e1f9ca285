"""Continuous loads: workbook cells and stored rate rows arriving as streams.

Each stream runs its batch counterpart on every micro-batch through ``foreachBatch``.
Writes are idempotent (ids from natural keys), so a micro-batch replayed after a failure
adds nothing twice, and the checkpoint location makes a stopped stream resume where it
stopped.
"""
