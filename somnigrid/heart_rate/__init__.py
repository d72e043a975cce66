"""Heart rate across devices: the per-second base table and the comparisons and series built on it."""
