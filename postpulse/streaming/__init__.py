"""Structured Streaming versions of the jobs: sources, exactly-once sinks and runners."""
