"""Runnable jobs: each takes a session and a landing folder and returns a DataFrame."""
