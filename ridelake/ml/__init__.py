"""MLlib fits, tuning, evaluation and scoring, each with its findings as a flat table."""
