"""Live Structured Streaming jobs: runners, sinks, keyed state and the replayed-stream results."""
