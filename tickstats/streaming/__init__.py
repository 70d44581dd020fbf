"""Structured Streaming jobs: keyed running statistics per micro-batch with
carried state, the feed capture, the topic archive and the series total."""
