"""Where data comes from and goes to: landed tables, topic transports and versioned tables."""
