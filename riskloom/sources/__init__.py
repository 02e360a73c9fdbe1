"""Read tables and CSV deliveries, and write results."""
