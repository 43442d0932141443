"""DataFrame-to-DataFrame transformations that define each medallion layer."""
