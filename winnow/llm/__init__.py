"""Operators that prepare text for language-model training: filtering, deduplication,
decontamination, quality scoring, secret scanning, formatting, archiving and packing."""
