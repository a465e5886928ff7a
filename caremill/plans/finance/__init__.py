"""Income by cost centre, from the profit-and-loss sheets."""
