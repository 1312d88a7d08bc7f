"""Uniform random shuffling of a DataFrame into equal-sized shards."""
