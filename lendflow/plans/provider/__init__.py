"""Jobs for cover images and summaries from an external provider."""
