"""PII detection and redaction using regex patterns, plus a character-level tagger for cases they miss."""
