"""Readers for the lake's inputs."""
