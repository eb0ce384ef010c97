"""Models fitted to the contract portfolio: churn rates, customer mix, early drops, usage and load shapes."""
