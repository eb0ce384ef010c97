"""Transformations that build the published hedged load forecast from contracts and usage profiles."""
