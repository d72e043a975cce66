"""Physiological metrics derived from individual signals: pulse, variability, arousal, sleep and exercise."""
