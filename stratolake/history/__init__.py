"""Change tracking and version history across overlapping snapshots."""
