"""Feature attribution methods and cross-checks between them."""
