"""Jobs that build the bronze, silver and gold layers, and the refresh that orchestrates them."""
