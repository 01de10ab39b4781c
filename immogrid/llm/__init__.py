"""Preparation of text corpora: duplicates, quality, language, leaks, archives, chats and mixing."""
