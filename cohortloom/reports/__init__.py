"""Matrices, file output, manifests, request handling and delivery for the six cohort reports."""
