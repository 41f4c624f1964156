"""Read-only audits, reports and views over the account tables."""
