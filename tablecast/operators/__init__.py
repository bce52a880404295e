"""Distributed building blocks: profiling, binning, row ids, splits, features, models."""
