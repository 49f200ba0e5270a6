"""Models trained on extracted facts, article text and assessor labels."""
