"""Analytics marts: creature dimension, usage facts, type scores, trends and star schema."""
