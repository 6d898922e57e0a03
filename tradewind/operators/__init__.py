"""DataFrame operators: decoding, bars, compaction, ordering, windows, checks."""
