"""Structured Streaming jobs on live feeds. Each job resumes from its checkpoint on restart."""
