"""Column expressions: validity rules, derived columns and lenient text parsing."""
