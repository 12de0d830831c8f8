"""Structured Streaming jobs for the click stream: landing and continuous sessions."""
