"""Structured Streaming: the word-count consumer, the streaming producer, stateful analytics and idempotent sinks."""
