"""Weakly supervised toxicity scoring with noisy voters, a label model and a linear classifier."""
