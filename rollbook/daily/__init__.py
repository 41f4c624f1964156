"""The daily job that incrementally applies all feeds to a store."""
