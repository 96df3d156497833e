"""Composed jobs: layer-writing runs over a folder of source tables."""
