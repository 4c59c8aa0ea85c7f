"""Data quality audits that detect source defects affecting downstream outputs."""
