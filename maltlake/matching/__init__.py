"""Entity resolution for listings and states, and prediction of missing values."""
