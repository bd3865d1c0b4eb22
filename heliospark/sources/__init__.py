"""Readers for stored tables, landed feed responses, archive documents and the remote service."""
