"""Stock balances, valuation and replenishment."""
