"""Readers for trip rows, the zone lookup and the landing area, and table sinks."""
