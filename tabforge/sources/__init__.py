"""Readers and writers for landing files, run zones, benchmarks and the model registry."""
