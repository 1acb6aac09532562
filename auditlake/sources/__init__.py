"""Readers for the stored tables and raw inputs."""
