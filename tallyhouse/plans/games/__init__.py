"""Plans for the game catalogue and the message feed derived from it."""
