"""Incremental jobs on Structured Streaming: landed files are folded in as they arrive.

Each job reads a landed table as a file stream, keeps its progress in a
checkpoint and applies every micro-batch with ``foreachBatch`` to a
folder-backed table.  Each batch writes only its own ``batch=<id>`` folder in
overwrite mode, so a batch replayed after a failure replaces its own output
and is never counted twice.
"""
