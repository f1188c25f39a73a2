"""Data quality checks on loaded data: completeness, plausibility and changes over time."""
