"""DataFrame operators: transforms, reports, marks, loads, run history, graphs, models."""
