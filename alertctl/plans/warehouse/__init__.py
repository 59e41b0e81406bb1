"""Account state and balances from the daily warehouse snapshots."""
