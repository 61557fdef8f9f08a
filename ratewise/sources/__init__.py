"""Readers for the raw review feed and the stored model artifacts."""
