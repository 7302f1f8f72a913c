"""Structured Streaming jobs over incoming bids. Each job resumes from its checkpoint folder."""
