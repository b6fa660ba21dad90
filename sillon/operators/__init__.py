"""Per-row and per-table operators built from DataFrame transformations."""
