"""Readers for landed data and the sinks that publish tables."""
