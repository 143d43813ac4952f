"""Reusable DataFrame transformations: parsing, ordered scans, joins, intervals and segmentation."""
