"""Models trained on stock history, logs and sales."""
