"""Readers for input tables, upload records, CSV exports, requests and warehouse orders."""
