"""Models that predict values missing from the feeds: pay, level, skills, size, segments and future volume."""
