"""Reading upstream tables and dumps, and storing catalog tables."""
