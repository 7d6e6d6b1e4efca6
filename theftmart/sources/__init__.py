"""Storage readers and writers for input tables, JSON, the warehouse and databases."""
