"""Jobs and report entry points over a folder of farm tables."""
