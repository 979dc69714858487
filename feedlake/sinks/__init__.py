"""Sinks: HTTP senders that run on executors and record one receipt per record."""
