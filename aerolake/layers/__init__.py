"""The bronze, silver and gold layers, and the hourly refresh that links them."""
