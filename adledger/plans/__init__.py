"""Composite jobs: batch loads, per-file replays and the runnable query catalogue."""
