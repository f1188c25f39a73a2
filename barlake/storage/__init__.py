"""Storage layer: the partitioned lake, keyed tables, catalog tables and scratch directories."""
