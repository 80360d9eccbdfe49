"""Usage predictions from a creature's stats or history, and recommendations based on them."""
