"""Language identification by Ziv-Merhav cross-parsing against per-language reference texts."""
