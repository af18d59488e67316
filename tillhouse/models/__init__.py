"""Models trained on the sales fact table and customer features."""
