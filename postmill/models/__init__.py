"""Models trained on stored posts to impute missing values."""
