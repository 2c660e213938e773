"""Bronze, silver and gold layers for a paginated directory of listings, built on Spark."""
