"""Customer lifecycle analytics: acquisition, renewals, overlapping contracts and churn."""
