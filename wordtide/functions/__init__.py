"""Column expressions: words, hashtags, mentions, links, UTC time, rule matching and envelope parsing."""
