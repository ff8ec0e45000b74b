"""Corpus preparation for language-model training: deduplicate, filter, mix, shard, pack and encode documents."""
