"""Delivery planning: assign every row a partition and offset before sending."""
