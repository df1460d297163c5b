"""Price, return, payout and market analyses on top of the warehouse models."""
