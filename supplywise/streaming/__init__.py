"""Structured Streaming versions of the OTIF mart and the trailing demand summary."""
