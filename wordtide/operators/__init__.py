"""DataFrame operators: posts, selection, words, topic health, statistics, sketches, pairs, graphs, models, merges."""
