"""Sales, product, customer, payment and marketing reports."""
