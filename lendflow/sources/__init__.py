"""Data sources: Parquet snapshots, the source database and the cover provider."""
