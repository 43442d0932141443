"""The daily pipeline, in which each stage reads one stored layer and updates the next."""
