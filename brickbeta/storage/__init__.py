"""Storage for results and intermediate tables: sinks, catalog tables, updatable tables and scratch space."""
