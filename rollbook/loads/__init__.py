"""Batch loads for new users and credentials, and pre-load validation."""
