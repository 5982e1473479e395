"""DataFrame operators: validation, typing, cleaning, routing, pivot and upsert."""
