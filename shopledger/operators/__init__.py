"""Query operators over the shop tables."""
