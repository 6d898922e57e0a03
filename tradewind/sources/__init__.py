"""Readers and writers: table folders, the tick topic, captured frames, sinks."""
