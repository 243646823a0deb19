"""Column-level helpers: money arithmetic, lenient ledger parsing and ordered sums."""
