"""Test suite for lendflow."""
