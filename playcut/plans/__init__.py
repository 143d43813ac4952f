"""End-to-end jobs for batch segmentation and for maintaining the event, segment and lookup tables."""
