"""Models that score activation calls for deadlock risk and accounts for dormancy."""
