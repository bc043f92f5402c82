"""DataFrame plans: entity builds, checks, loads, marts and reports."""
