"""Joins, ordered scans and graph algorithms that stay parallel under heavy key skew."""
