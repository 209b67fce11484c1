"""Readers for landed exports and the processed dataset, and the output sinks."""
