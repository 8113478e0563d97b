"""Column expressions for edge-list parsing, score formatting and comparison, and UTC dates."""
