"""Features, targets and the engagement, genre and revenue tier classifiers."""
