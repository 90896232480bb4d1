"""Typed readers for the publisher's raw inputs."""
