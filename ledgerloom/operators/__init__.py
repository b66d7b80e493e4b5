"""Skew-resistant DataFrame operators that are independent of the lending domain."""
