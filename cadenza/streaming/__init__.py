"""Structured Streaming jobs over the same tables.

Sources are file streams over stored tables; sinks are micro-batch stores whose writes are
committed per batch id, so a replayed batch (after a restart) is skipped and a batch that
failed half-way is rewritten under a new attempt without touching committed files.
"""
