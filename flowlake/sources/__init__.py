"""Readers that parse raw listings, archives, feed documents and messages into typed rows."""
