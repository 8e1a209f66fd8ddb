"""Table builds, checks, reports and runs assembled from the operators."""
