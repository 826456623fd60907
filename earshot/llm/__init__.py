"""Training-data operators for text corpora: tokenising, quality, deduplication, extraction and scans."""
