"""Streaming jobs that update tables incrementally as files arrive, without reprocessing earlier files."""
