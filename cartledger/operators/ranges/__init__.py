"""Dashboard metrics computed in bulk for any number of date ranges and accounts."""
