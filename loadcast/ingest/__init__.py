"""Ingestion steps that transform the enrollment feed into contracts and registered accounts."""
