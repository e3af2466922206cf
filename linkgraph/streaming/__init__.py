"""Structured Streaming jobs over registry tables read as file streams."""
