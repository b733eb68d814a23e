"""Jobs that read the source tables, run the operators and publish results."""
