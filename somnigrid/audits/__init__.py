"""Data-quality reports on the exports, their clocks and their signals."""
