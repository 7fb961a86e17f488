"""Models trained on plans and transactions."""
