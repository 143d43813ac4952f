"""Reports on the log, on its segmentation and on stored segments."""
