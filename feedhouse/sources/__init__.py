"""Readers: text, layout and delimited files, landed-file manifests and the
landing-zone tables."""
from feedhouse.sources.tables import LandingTables, read_table

__all__ = [
    "LandingTables",
    "read_table",
]
