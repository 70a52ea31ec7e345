"""Preparation of text for language-model training: quality rules, duplicate and
benchmark removal, language identification, mixing, sharding, chat formatting and
web archives."""
