"""Near-duplicate document clustering using weighted MinHash over TF-IDF word shingles."""
