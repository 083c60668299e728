"""Raw topic operations: frame and offset audits, transcoding, routing and resuming consumer groups."""
