"""Ingestion of uploaded files and audits of the raw inputs."""
