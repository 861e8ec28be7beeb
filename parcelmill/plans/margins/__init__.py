"""Customer profitability: revenue compared with the cost to serve."""
