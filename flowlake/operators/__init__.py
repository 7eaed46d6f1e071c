"""General-purpose DataFrame operators that keep task size bounded regardless of key skew."""
