"""Jobs that prepare text corpora for training: deduplication, filtering, scanning, scoring and mixing."""
