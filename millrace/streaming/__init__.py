"""Running operators as Structured Streaming queries: replaying recorded feeds batch by
batch, exactly-once sinks, upsert tables and observed per-batch statistics."""
