"""Turning stored request logs, state files and snapshots into rows, and writing them back out."""
