"""DataFrame operators: keyed running statistics, feed and capture decoding,
topic decoding, result-report parsing, tokenising and series statistics."""
