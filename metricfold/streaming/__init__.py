"""Structured Streaming jobs: versioned state, atomic batch replay, audit fan-out and report ticks."""
