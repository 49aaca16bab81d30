"""Incremental loads with Structured Streaming: new day files become fact rows and
keyed-table updates, exactly once per file, across stops and restarts."""
