"""Structured Streaming jobs: daily counts and rankings, quarantine, and incremental file landing."""
