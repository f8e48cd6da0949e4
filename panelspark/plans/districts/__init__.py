"""District completion rates by calendar month, and factors associated with their drops."""
