"""Device-agnostic DataFrame operators that tolerate heavy key skew."""
