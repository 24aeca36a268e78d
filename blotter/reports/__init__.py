"""Reports on the feed, the published topics and the archive, implemented as DataFrame transformations."""
