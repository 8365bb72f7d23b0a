"""Structured Streaming jobs: continuous active users, quarantine, sessions and warehouse folding."""
