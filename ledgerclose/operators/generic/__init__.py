"""Running totals, joins and graph traversals that stay parallel under data skew."""
