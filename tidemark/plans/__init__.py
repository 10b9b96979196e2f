"""Composite jobs built from the sources and operators: features, backtests and strategies."""
