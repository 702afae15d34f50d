"""Column-level building blocks: event-time windows, durations, patterns and tokens."""
