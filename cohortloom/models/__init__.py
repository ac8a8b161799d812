"""Statistical and machine learning models for customers, products and export columns."""
