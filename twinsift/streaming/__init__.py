"""Structured Streaming jobs for the live record feed and incoming uploads.

No job sets a watermark, because messages can arrive years late and must still be processed. Results are therefore
independent of arrival order, micro-batch boundaries and restarts. Cast integer key columns to string first: an
integer's format in a key depends on the entire column, which is never available to a stream.
"""
