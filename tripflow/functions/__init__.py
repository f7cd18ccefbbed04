"""Column expressions: casts, descriptions, keys, hashes, date buckets, durations and message codecs."""
