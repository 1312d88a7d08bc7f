"""Rule-based document quality filtering with a statistical bound on the false rejection rate."""
