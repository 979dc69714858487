"""Structured Streaming versions of the jobs.

Every job reads files as they land (``readStream`` with a bounded number of
files per micro-batch), keeps its progress in a checkpoint, and writes
through Spark's exactly-once file sink, whose metadata log makes readers see
only committed files; a batch replayed after a restart is written once. The
one complete-mode job (per-target delivery counts) commits a snapshot per
batch through ``feedlake.commits``. Jobs run with ``availableNow`` by
default: they process what is there and stop, which suits scheduled runs;
pass ``trigger`` to run continuously.
"""
