"""Structured Streaming: replay of tables as file streams, idempotent
per-micro-batch sinks, and runners that drive a query to completion."""
