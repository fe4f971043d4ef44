"""Inputs: landed tables, the observation topic, watch lists and HTTP fetching."""
