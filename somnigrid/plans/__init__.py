"""Data preparation jobs: normalise, fuse, segment into phases, publish, and refresh stored results."""
