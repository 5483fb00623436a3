"""Structured Streaming jobs. Every job checkpoints its progress and writes each micro-batch to an
output partition named by its batch id with a dynamic partition overwrite, so a batch replayed after a
failure replaces its own earlier, possibly partial, output instead of adding to it."""
