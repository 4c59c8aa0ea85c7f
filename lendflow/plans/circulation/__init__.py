"""Reports on collection usage, holds and patron accounts."""
