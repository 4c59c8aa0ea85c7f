"""Prediction, recommendation and clustering models."""
