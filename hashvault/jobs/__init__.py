"""Packaged jobs: one function per query, each taking a session and a landing folder."""
