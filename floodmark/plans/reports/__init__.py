"""Reports on balances, volumes, rates, customers and plans."""
