"""Readers and writers: landed-file manifests and routing, CSV records, JSON Lines, Parquet and cleaned CSV."""
