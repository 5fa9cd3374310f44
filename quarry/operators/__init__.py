"""Reusable DataFrame operators. They take column names, so the same
operator serves any table with the right shape."""
