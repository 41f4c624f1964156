"""Jobs that create a store and populate it from exports or with generated accounts."""
