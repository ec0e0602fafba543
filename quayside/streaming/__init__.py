"""Structured Streaming versions of the loads and monitors. Each resumes from its checkpoint on restart."""
