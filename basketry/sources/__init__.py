"""Readers and writers: input tables, workspace tables, CSV exports, the
persona JSON file and the model registry."""
