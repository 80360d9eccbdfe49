"""Statistics, leaderboards and month-over-month analyses of the catalogue and its usage."""
